-- uses: distinct_attributes, classified_attributes
WITH fates AS (
    SELECT url, insert_time,
           CASE WHEN a.value = '' OR contains(a.value, 'javascript') OR datatype = 'src' THEN 'noise'
                ELSE coalesce(branch, 'unused') END AS fate
    FROM distinct_attributes a
    LEFT JOIN classified_attributes USING (url, insert_time, xpath, datatype)
)
SELECT url, insert_time, raw_rows, raw_rows - count(*) AS repeated_rows,
       count(*) FILTER (fate = 'noise') AS noise_rows,
       count(*) FILTER (fate = 'unused') AS unused_rows,
       count(*) FILTER (fate = 'menu') AS menu_rows,
       count(*) FILTER (fate = 'main') AS main_rows,
       count(*) FILTER (fate = 'ignored') AS ignored_rows,
       count(*) FILTER (fate = 'unmatched') AS unmatched_rows
FROM fates
JOIN (SELECT url, insert_time, count(*) AS raw_rows FROM page_attributes GROUP BY ALL)
    USING (url, insert_time)
GROUP BY url, insert_time, raw_rows
