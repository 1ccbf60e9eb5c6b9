SELECT * FROM report_history ANTI JOIN report_revisions USING (url, insert_time)
UNION ALL BY NAME
SELECT url, insert_time, entry.pivot_class, entry.group_lv2, entry.key_gp2, entry.href, entry.text
FROM (
    SELECT url, insert_time, unnest(report_rows) AS entry
    FROM report_revisions
    WHERE revision_id IN (SELECT max(revision_id) FROM report_revisions GROUP BY url, insert_time)
)
WHERE entry IS NOT NULL
