SELECT ingestion_run_id, line_number, line_text, verdict AS reason
FROM {{vector_lines}}
WHERE verdict NOT IN ('valid', 'blank')
