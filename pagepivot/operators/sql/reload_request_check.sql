-- uses: stored_snapshots, load_counts
WITH resolved AS (
    SELECT request_id, url,
           coalesce(insert_time, (SELECT max(s.insert_time) FROM stored_snapshots s WHERE s.url = r.url))
               AS insert_time
    FROM reload_requests r
)
SELECT request_id, url, insert_time,
       coalesce(s.attribute_rows, 0) AS attribute_rows, coalesce(l.report_rows, 0) AS report_rows,
       CASE WHEN l.report_rows > 0 THEN 'already_loaded'
            WHEN s.attribute_rows > 0 THEN 'ready'
            ELSE 'no_data' END AS status
FROM resolved
LEFT JOIN stored_snapshots s USING (url, insert_time)
LEFT JOIN load_counts l USING (url, insert_time)
