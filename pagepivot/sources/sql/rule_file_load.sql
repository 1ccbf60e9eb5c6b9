WITH files AS (
    SELECT draft_no,
           string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)),
                        chr(10)) AS lines
    FROM rule_drafts
), lines AS (
    SELECT draft_no, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), parsed AS (
    SELECT draft_no, line_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){3}') THEN
               list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda field:
                   IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
           END AS fields
    FROM lines
    WHERE line <> ''
)
SELECT draft_no, line_no,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN fields[3] = '' OR fields[1] || fields[2] = '' THEN 'unusable'
            WHEN fields[1] = '' THEN 'substring'
            ELSE 'exact' END AS kind,
       fields[1] AS group_lv1, fields[2] AS group_lv2, fields[3] AS class_name
FROM parsed
