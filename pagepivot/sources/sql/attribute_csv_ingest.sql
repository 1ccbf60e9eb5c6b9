SELECT url, insert_time, xpath, datatype, coalesce(group_lv1, '') AS group_lv1,
       coalesce(group_lv2, '') AS group_lv2, coalesce(sub_xpath, '') AS sub_xpath,
       coalesce(value, '') AS value
FROM page_attributes
WHERE strftime(try_strptime(insert_time, '%Y%m%d%H%M'), '%Y%m%d%H00') = insert_time
  AND xpath <> ''
  AND datatype IN ('alt', 'class', 'href', 'innerHTML', 'src', 'text', 'title')
