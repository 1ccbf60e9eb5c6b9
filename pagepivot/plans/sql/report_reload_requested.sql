-- uses: reload_request_check, union_report
WITH replaced AS (SELECT url, insert_time FROM reload_request_check WHERE attribute_rows > 0)
SELECT * FROM union_report SEMI JOIN replaced USING (url, insert_time)
UNION ALL BY NAME
SELECT * FROM report_history ANTI JOIN replaced USING (url, insert_time)
