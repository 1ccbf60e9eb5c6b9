-- uses: report_compaction
SELECT IF(pivot_class = '全站分類', 'sub', 'main') AS branch, url, insert_time,
       coalesce(pivot_class, '') AS pivot_class, coalesce(group_lv2, '') AS group_lv2, key_gp2,
       coalesce(href, '') AS href, coalesce(text, '') AS text
FROM report_compaction
