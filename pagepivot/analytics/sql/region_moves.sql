-- uses: distinct_attributes, stored_snapshots
WITH contents AS (
    SELECT url, insert_time, group_lv1, list_sort(list(DISTINCT split_part(value, '?', 1))) AS content
    FROM distinct_attributes
    WHERE datatype = 'href' AND value <> '' AND NOT contains(value, 'javascript')
    GROUP BY ALL
), unmistakable AS (
    SELECT * FROM contents JOIN stored_snapshots USING (url, insert_time)
    QUALIFY count(*) OVER (PARTITION BY url, insert_time, content) = 1
)
SELECT b.url, b.insert_time, b.group_lv1 AS to_region, b.previous_time, a.group_lv1 AS from_region,
       len(b.content) AS links
FROM unmistakable a
JOIN unmistakable b ON a.url = b.url AND a.insert_time = b.previous_time AND a.content = b.content
WHERE a.group_lv1 <> b.group_lv1
