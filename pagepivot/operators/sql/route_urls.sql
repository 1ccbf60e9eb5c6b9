SELECT url,
       arg_min(profile_name, profile_no) AS profile_name,
       arg_min(coalesce(table_name, profile_name), profile_no) AS table_name,
       count(profile_no) AS matching_profiles,
       captures
FROM (SELECT url, count(*) AS captures FROM page_captures GROUP BY url)
LEFT JOIN page_profiles ON try(regexp_matches(url, url_pattern))
GROUP BY url, captures
