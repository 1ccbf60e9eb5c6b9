WITH sets AS (
    SELECT url, pivot_class, insert_time,
           coalesce(list_sort(list(DISTINCT link) FILTER (link <> '')), []) AS links
    FROM (SELECT *, unnest(string_split(coalesce(href, ''), '||')) AS link FROM report_history)
    GROUP BY url, pivot_class, insert_time
), pairs AS (
    SELECT *, lag(links) OVER (PARTITION BY url, pivot_class ORDER BY insert_time) AS earlier FROM sets
)
SELECT url, pivot_class, count(*) AS snapshots, count(*) FILTER (links <> earlier) AS changes,
       coalesce(sum(len(links) - len(list_intersect(links, earlier))) FILTER (earlier IS NOT NULL), 0)::BIGINT
           AS links_added,
       len(list_distinct(flatten(list(links)))) AS distinct_links,
       changes / nullif(snapshots - 1, 0) AS change_rate
FROM pairs
GROUP BY url, pivot_class
