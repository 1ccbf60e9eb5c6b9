SELECT url, insert_time, count(*) FILTER (NOT failed) AS read_paths, count(*) FILTER (failed) AS failed_paths,
       failed_paths / count(*) AS failure_rate
FROM (SELECT url, insert_time, xpath, false AS failed FROM page_attributes
      UNION
      SELECT url, insert_time, xpath, true FROM error_xpaths)
GROUP BY url, insert_time
