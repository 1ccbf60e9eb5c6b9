WITH targets AS (
    SELECT regexp_extract(value, '^[^?#]*') AS target, count(DISTINCT url) AS referring_pages,
           min(insert_time) AS first_seen, max(insert_time) AS last_seen
    FROM page_attributes
    WHERE datatype = 'href' AND regexp_matches(value, '^https?://')
    GROUP BY ALL
)
SELECT *, (SELECT arg_min(profile_name, profile_no) FROM page_profiles
           WHERE try(regexp_matches(target, url_pattern))) AS profile_name
FROM targets
WHERE target NOT IN (SELECT regexp_extract(url, '^[^?#]*') FROM page_attributes)
