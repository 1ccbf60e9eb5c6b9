-- uses: classified_attributes
WITH contents AS (
    SELECT group_lv1, class_name, url, insert_time, list_sort(list(DISTINCT value)) AS content
    FROM classified_attributes
    WHERE branch IN ('main', 'unmatched')
    GROUP BY ALL
), observed AS (
    SELECT group_lv1, class_name, url, count(DISTINCT content) AS variants
    FROM contents
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT group_lv1, class_name, count(*) AS observed_pages, count(*) FILTER (variants = 1) AS static_pages,
       static_pages / observed_pages AS static_share
FROM observed
GROUP BY group_lv1, class_name
