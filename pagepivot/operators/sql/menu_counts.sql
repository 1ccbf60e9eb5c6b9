-- uses: classified_attributes
SELECT url, insert_time, xpath, datatype, value, class_name,
       count(*) OVER (PARTITION BY url, insert_time, xpath, value) AS value_on_path,
       count(*) OVER (PARTITION BY url, insert_time, xpath) AS rows_on_path,
       count(*) OVER (PARTITION BY url, insert_time, class_name, value) AS value_in_class
FROM classified_attributes
WHERE branch = 'menu'
