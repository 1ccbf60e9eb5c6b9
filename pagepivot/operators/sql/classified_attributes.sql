-- uses: distinct_attributes, rule_matches
SELECT url, insert_time, xpath, datatype, group_lv1,
       CASE WHEN kind = 'substring' THEN rule_path ELSE group_lv2 END AS group_lv2,
       sub_xpath, value, coalesce(class_name, '') AS class_name,
       CASE WHEN kind = 'substring' THEN 'menu'
            WHEN kind IS NULL THEN 'unmatched'
            WHEN class_name = 'Ignore' THEN 'ignored'
            ELSE 'main' END AS branch
FROM distinct_attributes
LEFT JOIN (SELECT * FROM rule_matches WHERE wins) USING (xpath, group_lv1)
WHERE datatype IN ('href', 'innerHTML', 'text', 'alt')
  AND value <> '' AND NOT contains(value, 'javascript')
  AND (kind IS DISTINCT FROM 'substring' OR datatype <> 'alt')
