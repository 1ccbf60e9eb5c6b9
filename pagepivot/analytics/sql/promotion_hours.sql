-- The reported snapshots that have main rows, each with its place and its neighbours.
SELECT *, row_number() OVER page AS snapshot_no, lag(insert_time) OVER page AS previous_time,
       lead(insert_time) OVER page AS next_time
FROM (SELECT DISTINCT url, insert_time FROM report_history WHERE pivot_class <> '全站分類')
WINDOW page AS (PARTITION BY url ORDER BY insert_time)
