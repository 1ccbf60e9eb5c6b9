-- uses: stored_snapshots, load_counts
SELECT url, insert_time, attribute_rows, coalesce(l.report_rows, 0) AS report_rows,
       next_time IS NULL AS is_latest,
       CASE WHEN l.report_rows > 0 THEN 'loaded' WHEN is_latest THEN 'pending' ELSE 'skipped' END AS status,
       arrived_at,
       EXISTS (SELECT 1 FROM stored_snapshots o
               WHERE o.url = s.url AND o.insert_time > s.insert_time AND o.arrived_at < s.arrived_at)
           AS overtaken
FROM stored_snapshots s
LEFT JOIN load_counts l USING (url, insert_time)
