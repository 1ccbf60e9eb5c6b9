-- uses: menu_report, main_report, latest_snapshot
SELECT * FROM (SELECT 'sub' AS branch, * FROM menu_report UNION ALL SELECT 'main', * FROM main_report)
SEMI JOIN latest_snapshot USING (url, insert_time)
