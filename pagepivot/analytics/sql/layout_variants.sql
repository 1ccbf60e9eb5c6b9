-- uses: distinct_attributes, rules_by_kind
WITH regions AS (
    SELECT DISTINCT url, insert_time, group_lv1,
           group_lv1 IN (SELECT group_lv1 FROM rules_by_kind WHERE kind = 'exact') AS ruled
    FROM distinct_attributes
), layouts AS (
    SELECT url, insert_time, string_agg(group_lv1, '|' ORDER BY group_lv1) AS layout
    FROM regions
    GROUP BY ALL
)
SELECT layout, count(DISTINCT (url, insert_time)) AS snapshots, count(DISTINCT url) AS pages,
       min(insert_time) AS first_seen, max(insert_time) AS last_seen,
       count(DISTINCT group_lv1) AS regions, count(DISTINCT group_lv1) FILTER (ruled) AS ruled_regions
FROM layouts JOIN regions USING (url, insert_time)
GROUP BY layout
