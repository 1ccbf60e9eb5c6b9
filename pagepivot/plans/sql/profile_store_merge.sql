WITH winners AS (
    SELECT * FROM (SELECT * FROM page_attributes UNION ALL BY NAME SELECT * FROM attribute_rewrites)
    QUALIFY row_number() OVER (
        PARTITION BY url, insert_time, xpath, datatype
        ORDER BY stored_at DESC, value DESC NULLS LAST, group_lv1 DESC NULLS LAST,
                 group_lv2 DESC NULLS LAST, sub_xpath DESC NULLS LAST) = 1
), routes AS (
    SELECT url, min(profile_no) AS profile_no
    FROM (SELECT DISTINCT url FROM winners) JOIN page_profiles ON try(regexp_matches(url, url_pattern))
    GROUP BY url
), profiles AS (
    SELECT *, IF(len(column_names) > 0, column_names, ['group_lv1', 'group_lv2', 'sub_xpath']) AS listed
    FROM page_profiles
)
SELECT profile_name, coalesce(table_name, profile_name) AS table_name, url, insert_time, xpath, datatype,
       IF(list_contains(listed, 'group_lv1'), group_lv1, NULL) AS group_lv1,
       IF(list_contains(listed, 'group_lv2'), group_lv2, NULL) AS group_lv2,
       IF(list_contains(listed, 'sub_xpath'), sub_xpath, NULL) AS sub_xpath,
       value
FROM winners JOIN routes USING (url) JOIN profiles USING (profile_no)
