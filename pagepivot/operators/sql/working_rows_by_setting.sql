-- The main rows as they go into the pivot, under the default settings and under the two options.
-- uses: named_rows_by_setting
WITH kept AS (
    SELECT * FROM named_rows_by_setting
    QUALIFY rank() OVER (PARTITION BY with_options, url, insert_time, pivot_class, value ORDER BY row_key) = 1
), pairs AS (
    SELECT with_options, url, insert_time, pivot_class, min(group_lv2) AS shared_list
    FROM kept
    GROUP BY ALL
    HAVING list(datatype ORDER BY datatype) = ['href', 'text'] AND shared_list <> ''
), merged AS (
    SELECT * REPLACE (coalesce(shared_list, group_lv2) AS group_lv2)
    FROM kept LEFT JOIN pairs USING (with_options, url, insert_time, pivot_class)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY with_options, url, insert_time ORDER BY row_key, heading_key)
              - row_number() OVER (PARTITION BY with_options, url, insert_time, pivot_class, group_lv2
                                   ORDER BY row_key, heading_key) AS run
    FROM merged
), steps AS (
    SELECT *, xpath IS DISTINCT FROM lag(xpath) OVER (
        PARTITION BY with_options, url, insert_time, pivot_class, group_lv2, run
        ORDER BY row_key, heading_key) AS step
    FROM runs
)
SELECT with_options, url, insert_time, row_key, heading_key, xpath, datatype, value, pivot_class, group_lv2,
       count(*) FILTER (step) OVER (
           PARTITION BY with_options, url, insert_time, pivot_class, group_lv2, run
           ORDER BY row_key, heading_key) AS key_gp2
FROM steps
