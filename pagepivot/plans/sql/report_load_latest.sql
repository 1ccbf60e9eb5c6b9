-- uses: report_backfill, latest_snapshot
SELECT * FROM report_backfill SEMI JOIN latest_snapshot USING (url, insert_time)
