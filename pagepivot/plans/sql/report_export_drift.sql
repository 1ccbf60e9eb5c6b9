-- uses: report_compaction
WITH copies AS (
    SELECT url, insert_time, count(*) FILTER (is_current) AS reported,
           count(*) FILTER (NOT is_current) AS exported
    FROM (SELECT *, true AS is_current FROM report_compaction
          UNION ALL BY NAME SELECT *, false AS is_current FROM report_history)
    GROUP BY url, insert_time, coalesce(pivot_class, ''), coalesce(group_lv2, ''), key_gp2,
             coalesce(href, ''), coalesce(text, '')
)
SELECT url, insert_time, sum(reported)::BIGINT AS report_rows, sum(exported)::BIGINT AS exported_rows,
       CASE WHEN exported_rows = 0 THEN 'missing' WHEN report_rows = 0 THEN 'withdrawn'
            ELSE 'outdated' END AS state
FROM copies GROUP BY url, insert_time HAVING bool_or(reported <> exported)
