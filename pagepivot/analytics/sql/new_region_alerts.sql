-- uses: classified_attributes, stored_snapshots
WITH unmatched AS (
    SELECT * FROM classified_attributes WHERE branch = 'unmatched'
), texts AS (
    SELECT group_lv1, value AS common_text
    FROM unmatched
    WHERE datatype IN ('text', 'alt')
    GROUP BY group_lv1, value
    QUALIFY row_number() OVER (PARTITION BY group_lv1 ORDER BY count(*) DESC, value) = 1
)
SELECT group_lv1, count(*) AS attribute_rows, count(DISTINCT (url, insert_time)) AS snapshots,
       count(DISTINCT url) AS pages, min(insert_time) AS first_seen, max(insert_time) AS last_seen,
       count(DISTINCT url) FILTER (next_time IS NULL) AS open_pages, common_text
FROM unmatched
JOIN stored_snapshots USING (url, insert_time)
LEFT JOIN texts USING (group_lv1)
GROUP BY group_lv1, common_text
