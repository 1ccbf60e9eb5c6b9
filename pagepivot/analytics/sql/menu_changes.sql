WITH menu AS (
    SELECT url, insert_time, coalesce(group_lv2, '') AS label, key_gp2, href, coalesce(text, '') AS title
    FROM report_history
    WHERE pivot_class = '全站分類'
), hours AS (
    SELECT *, lag(insert_time) OVER page AS previous_time, lead(insert_time) OVER page AS next_time
    FROM (SELECT DISTINCT url, insert_time FROM menu)
    WINDOW page AS (PARTITION BY url ORDER BY insert_time)
), entries AS (
    SELECT * FROM menu JOIN hours USING (url, insert_time)
    WHERE href <> ''
    QUALIFY row_number() OVER (PARTITION BY url, insert_time, href ORDER BY label, key_gp2, title) = 1
)
SELECT url, insert_time, href,
       CASE WHEN a.title IS NULL THEN 'added'
            WHEN b.title IS NULL THEN 'removed'
            WHEN a.title <> b.title THEN 'renamed'
            WHEN a.label <> b.label OR a.key_gp2 <> b.key_gp2 THEN 'moved' END AS change,
       a.label AS old_label, b.label AS new_label, a.key_gp2 AS old_position, b.key_gp2 AS new_position,
       a.title AS old_text, b.title AS new_text
FROM (SELECT * REPLACE (next_time AS insert_time) FROM entries WHERE next_time IS NOT NULL) a
FULL JOIN (SELECT * FROM entries WHERE previous_time IS NOT NULL) b USING (url, insert_time, href)
WHERE change IS NOT NULL
