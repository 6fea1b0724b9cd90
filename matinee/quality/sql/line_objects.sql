-- The archived lines that are one complete JSON object.
SELECT * FROM landing_lines WHERE json_type(try_cast(line_text AS JSON)) = 'OBJECT'
