-- uses: union_report
SELECT * FROM union_report ANTI JOIN report_history USING (url, insert_time)
