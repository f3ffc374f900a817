FROM {{hourly_rows(6)}}
