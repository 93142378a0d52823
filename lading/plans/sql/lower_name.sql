-- Full Unicode lower case: U+0130 maps to i and U+0307, which lower() alone does not do.
SELECT DISTINCT a[2] AS name_text, lower(replace(a[2], chr(304), 'i' || chr(775))) AS name_lower
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM feed_lines WHERE line_no <> 1)
WHERE len(a) >= 2
