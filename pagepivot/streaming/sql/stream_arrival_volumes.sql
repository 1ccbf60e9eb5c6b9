-- uses: distinct_attributes
SELECT date_trunc('hour', stored_at) AS window_start, count(*) AS attribute_rows,
       count(DISTINCT (url, insert_time)) AS snapshots,
       count(*) FILTER (insert_time < strftime(stored_at, '%Y%m%d%H00')) AS late_rows
FROM distinct_attributes
GROUP BY window_start
