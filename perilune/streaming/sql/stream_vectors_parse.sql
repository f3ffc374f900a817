FROM {{parsed_vectors}}
