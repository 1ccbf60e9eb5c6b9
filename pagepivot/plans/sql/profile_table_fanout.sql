-- uses: distinct_attributes
WITH routed AS (
    SELECT count(*) AS row_count,
           (SELECT min(profile_no) FROM page_profiles WHERE try(regexp_matches(url, url_pattern)))
               AS profile_no
    FROM distinct_attributes
    GROUP BY url
), profiles AS (
    SELECT *, list_filter(column_names, lambda name, place:
                  list_contains(available, name) AND list_position(column_names, name) = place) AS chosen
    FROM (SELECT *, ['url', 'insert_time', 'xpath', 'datatype', 'group_lv1', 'group_lv2', 'sub_xpath',
                     'value', 'stored_at'] AS available
          FROM page_profiles)
)
SELECT profile_name, coalesce(table_name, profile_name) AS table_name,
       array_to_string(IF(len(chosen) > 0, chosen, available), ',') AS stored_columns,
       (SELECT coalesce(sum(r.row_count), 0) FROM routed r WHERE r.profile_no = p.profile_no)::BIGINT
           AS row_count
FROM profiles p
