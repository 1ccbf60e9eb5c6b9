-- uses: link_mentions, promotion_hours
SELECT url, link, min(insert_time) AS first_seen, max(insert_time) AS last_seen,
       count(DISTINCT insert_time) AS snapshots, count(DISTINCT pivot_class) AS sections,
       count(next_time) < count(*) AS ongoing
FROM (SELECT *, snapshot_no - dense_rank() OVER (PARTITION BY url, link ORDER BY insert_time) AS run
      FROM link_mentions JOIN promotion_hours USING (url, insert_time)
      WHERE pivot_class <> '全站分類')
GROUP BY url, link, run
