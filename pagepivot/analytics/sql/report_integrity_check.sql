SELECT url, insert_time,
       count(*) FILTER (pivot_class = '全站分類') AS menu_rows,
       count(*) FILTER (pivot_class <> '全站分類') AS main_rows,
       count(pivot_class) - count(DISTINCT (pivot_class, coalesce(group_lv2, ''), key_gp2))
           FILTER (pivot_class IS NOT NULL) AS surplus_rows,
       count(pivot_table) > 0 AS has_audit,
       CASE WHEN menu_rows + main_rows = 0 THEN 'lost'
            WHEN main_rows = 0 THEN 'menu_only'
            WHEN menu_rows = 0 THEN 'main_only'
            WHEN surplus_rows > 0 THEN 'doubled'
            ELSE 'whole' END AS status
FROM (SELECT * FROM report_history
      UNION ALL BY NAME
      SELECT url, insert_time, pivot_table FROM audit_documents)
GROUP BY url, insert_time
