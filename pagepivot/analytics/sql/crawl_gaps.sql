WITH hours AS (
    SELECT *, try_strptime(insert_time, '%Y%m%d%H%M') AS moment
    FROM (SELECT url, insert_time FROM page_attributes UNION SELECT url, insert_time FROM report_history)
    WHERE strftime(moment, '%Y%m%d%H00') = insert_time
)
SELECT url, insert_time AS gap_after, lead(insert_time) OVER page AS gap_before,
       date_diff('hour', moment, lead(moment) OVER page) - 1 AS missing_hours
FROM hours
WINDOW page AS (PARTITION BY url ORDER BY insert_time)
QUALIFY missing_hours > 0
