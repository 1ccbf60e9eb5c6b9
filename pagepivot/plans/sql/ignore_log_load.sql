-- uses: classified_attributes
SELECT url, insert_time, group_lv1, group_lv2, xpath, value
FROM classified_attributes
WHERE branch = 'ignored'
