-- uses: stored_snapshots, union_report, classified_attributes
WITH written AS (
    SELECT url, insert_time, branch FROM classified_attributes
    UNION ALL
    SELECT url, insert_time, 'report' FROM union_report
)
SELECT url, insert_time,
       count(*) FILTER (branch = 'report') AS report_rows,
       count(*) FILTER (branch = 'unmatched') AS unmatched_rows,
       count(*) FILTER (branch = 'ignored') AS ignored_rows,
       2::BIGINT AS audit_rows
FROM stored_snapshots
ANTI JOIN report_history USING (url, insert_time)
LEFT JOIN written USING (url, insert_time)
GROUP BY url, insert_time
