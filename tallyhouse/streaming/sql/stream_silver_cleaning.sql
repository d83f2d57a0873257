SELECT * EXCLUDE (line_id) FROM {{clean_lines}}
