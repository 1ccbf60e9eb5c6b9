SELECT url, insert_time, count(*) AS report_rows FROM report_history GROUP BY ALL
