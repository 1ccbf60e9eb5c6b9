WITH hours AS (
    SELECT *, row_number() OVER page AS snapshot_no, lead(insert_time) OVER page AS next_time
    FROM (SELECT DISTINCT url, insert_time FROM report_history)
    WINDOW page AS (PARTITION BY url ORDER BY insert_time)
), blanked AS (
    SELECT url, insert_time, pivot_class, coalesce(group_lv2, '') AS group_lv2, key_gp2,
           coalesce(href, '') AS href, coalesce(text, '') AS text
    FROM report_history
), contents AS (
    SELECT * FROM blanked
    QUALIFY row_number() OVER (PARTITION BY url, insert_time, pivot_class, group_lv2, key_gp2
                               ORDER BY href DESC, text DESC) = 1
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY url, pivot_class, group_lv2, key_gp2, href, text ORDER BY insert_time) AS run
    FROM contents JOIN hours USING (url, insert_time)
)
SELECT url, pivot_class, group_lv2, key_gp2, min(insert_time) AS valid_from,
       last(next_time ORDER BY insert_time) AS valid_to, href, text
FROM runs
GROUP BY url, pivot_class, group_lv2, key_gp2, href, text, run
