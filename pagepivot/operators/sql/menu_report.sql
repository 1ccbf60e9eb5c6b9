-- uses: menu_working_rows
SELECT url, insert_time, '全站分類' AS pivot_class, label AS group_lv2, key_gp2,
       coalesce(string_agg(value || '||', '') FILTER (datatype = 'href'), '') AS href,
       coalesce(string_agg(value || '||', '') FILTER (datatype = 'innerHTML'), '') AS text
FROM menu_working_rows
WHERE label IS NOT NULL
GROUP BY url, insert_time, label, key_gp2
