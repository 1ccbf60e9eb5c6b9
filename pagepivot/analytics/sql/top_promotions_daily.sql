-- uses: link_mentions
SELECT day, row_number() OVER (PARTITION BY day ORDER BY pages DESC, snapshots DESC, link) AS place,
       link, pages, snapshots
FROM (SELECT left(insert_time, 8) AS day, link, count(DISTINCT url) AS pages,
             count(DISTINCT (url, insert_time)) AS snapshots
      FROM link_mentions
      WHERE pivot_class <> '全站分類'
      GROUP BY ALL)
QUALIFY place <= 10
