-- uses: classified_attributes
SELECT url, insert_time, group_lv1, group_lv2, xpath FROM classified_attributes WHERE branch = 'unmatched'
