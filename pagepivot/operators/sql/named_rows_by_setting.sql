-- The named main rows, under the default settings and under the two options.
-- uses: clean_rows_by_setting
WITH runs AS (
    SELECT *, regexp_matches(sub_xpath, 'h[34]$') AS is_heading,
           regexp_extract(class_name, '_\d+$') AS suffix,
           regexp_replace(class_name, '_\d+$', '') AS stem,
           row_number() OVER (PARTITION BY with_options, url, insert_time ORDER BY row_key)
           - row_number() OVER (PARTITION BY with_options, url, insert_time, class_name, group_lv2
                                ORDER BY row_key) AS run
    FROM clean_rows_by_setting
), steps AS (
    SELECT *, xpath IS DISTINCT FROM lag(xpath) OVER (
        PARTITION BY with_options, url, insert_time, class_name, group_lv2, run ORDER BY row_key) AS step
    FROM runs
), numbered AS (
    SELECT *, count(*) FILTER (step) OVER (
        PARTITION BY with_options, url, insert_time, class_name, group_lv2, run ORDER BY row_key) AS run_no
    FROM steps
), headings AS (
    SELECT with_options, url, insert_time, class_name, row_key AS heading_key, value AS heading
    FROM numbered
    WHERE is_heading AND value <> ''
), stems AS (
    SELECT with_options, url, insert_time, class_name AS stem, arg_min(heading, heading_key) AS stem_heading
    FROM headings
    GROUP BY ALL
)
SELECT with_options, url, insert_time, row_key, coalesce(heading_key, -1) AS heading_key, xpath,
       datatype, class_name, group_lv2, value, run_no,
       CASE WHEN NOT contains(class_name, '連結') THEN coalesce(heading, class_name)
            WHEN heading IS NOT NULL THEN heading || '_' || run_no
            WHEN suffix <> '' AND stem_heading IS NOT NULL THEN stem_heading || suffix
            ELSE class_name END AS pivot_class
FROM numbered
LEFT JOIN headings USING (with_options, url, insert_time, class_name)
LEFT JOIN stems USING (with_options, url, insert_time, stem)
WHERE NOT is_heading
