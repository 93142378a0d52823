SELECT file_name, line_no, split_part(line, ',', 1) AS id_text,
       CASE WHEN regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
            THEN try_cast(split_part(line, ',', 1) AS INTEGER) END AS id
FROM ({data_lines})
