-- uses: latest_snapshot
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (SELECT url, unnest([value, regexp_extract(value, '^[^?#]*')]) AS target
          FROM page_attributes SEMI JOIN latest_snapshot USING (url, insert_time)
          WHERE datatype = 'href')
    WHERE target IN (SELECT url FROM latest_snapshot)
), routes(url, depth, home_url) USING KEY (url) AS (
    SELECT url, 0::BIGINT, url FROM latest_snapshot WHERE regexp_full_match(url, 'https?://[^/]+/?')
    UNION ALL
    SELECT target, min(depth) + 1, min(home_url)
    FROM routes JOIN edges USING (url)
    WHERE target NOT IN (SELECT url FROM recurring.routes)
    GROUP BY target
)
SELECT url, depth, home_url FROM latest_snapshot LEFT JOIN routes USING (url)
