-- The attribute store without repeated rows, nulls blanked.
SELECT DISTINCT url, insert_time, xpath, datatype, coalesce(group_lv1, '') AS group_lv1,
       coalesce(group_lv2, '') AS group_lv2, coalesce(sub_xpath, '') AS sub_xpath,
       coalesce(value, '') AS value, stored_at
FROM page_attributes
