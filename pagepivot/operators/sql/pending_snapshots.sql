SELECT url, insert_time FROM page_attributes EXCEPT SELECT url, insert_time FROM report_history
