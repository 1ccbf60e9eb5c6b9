SELECT capture_id, strftime(captured_at, '%Y%m%d%H00') AS insert_time, url, html, strlen(html) AS n_bytes
FROM page_captures
WHERE html <> ''
