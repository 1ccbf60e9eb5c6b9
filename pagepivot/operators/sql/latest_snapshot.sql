SELECT url, max(insert_time) AS insert_time FROM page_attributes GROUP BY url
