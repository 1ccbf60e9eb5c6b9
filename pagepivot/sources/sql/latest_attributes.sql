-- uses: latest_snapshot
SELECT DISTINCT * FROM page_attributes SEMI JOIN latest_snapshot USING (url, insert_time)
