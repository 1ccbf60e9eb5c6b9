-- uses: distinct_attributes
WITH pieces AS (
    SELECT url, group_lv1, regexp_extract(value, '^[^?#]*') AS target,
           unnest(string_split(regexp_extract(value, '^[^?#]*\?([^#]*)', 1), '&')) AS piece
    FROM distinct_attributes
    WHERE datatype = 'href'
)
SELECT group_lv1, split_part(piece, '=', 1) AS parameter, count(*) AS uses,
       count(DISTINCT regexp_extract(piece, '(?s)=(.*)', 1)) AS settings,
       count(DISTINCT target) AS targets, count(DISTINCT url) AS pages
FROM pieces
WHERE piece <> ''
GROUP BY ALL
