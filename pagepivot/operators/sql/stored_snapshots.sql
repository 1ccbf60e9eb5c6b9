-- Each stored snapshot with its size, its arrival and its neighbours.
-- uses: distinct_attributes
SELECT url, insert_time, count(*) AS attribute_rows, min(stored_at) AS arrived_at,
       lag(insert_time) OVER page AS previous_time,
       lead(insert_time) OVER page AS next_time
FROM distinct_attributes
GROUP BY url, insert_time
WINDOW page AS (PARTITION BY url ORDER BY insert_time)
