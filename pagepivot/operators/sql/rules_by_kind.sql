-- The rules in force, nulls blanked, each with its kind.
SELECT *, CASE WHEN class_name <> '' AND group_lv1 <> '' THEN 'exact'
               WHEN class_name <> '' AND group_lv2 <> '' THEN 'substring'
               ELSE 'unusable' END AS kind
FROM (SELECT rule_no, coalesce(group_lv1, '') AS group_lv1, coalesce(group_lv2, '') AS group_lv2,
             coalesce(class_name, '') AS class_name
      FROM class_rules)
