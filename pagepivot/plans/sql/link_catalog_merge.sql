-- uses: link_mentions
SELECT link, min(insert_time) OVER sightings AS first_seen, insert_time AS last_seen,
       count(DISTINCT (url, insert_time)) OVER sightings AS snapshots,
       url AS last_url, pivot_class AS last_class, coalesce(text, '') AS last_text
FROM link_mentions
WINDOW sightings AS (PARTITION BY link)
QUALIFY row_number() OVER (PARTITION BY link
                           ORDER BY insert_time DESC, url, pivot_class, coalesce(text, '')) = 1
