SELECT regexp_replace(xpath, '\[\d+\]', '', 'g') AS shape,
       count(*) FILTER (is_error) AS failed,
       count(DISTINCT url) FILTER (is_error) AS pages,
       count(*) FILTER (NOT is_error) AS succeeded,
       failed / (failed + succeeded) AS failure_rate,
       max(insert_time) FILTER (is_error) AS last_failure
FROM (SELECT url, insert_time, xpath, true AS is_error FROM error_xpaths
      UNION
      SELECT url, insert_time, xpath, false FROM page_attributes)
GROUP BY shape
HAVING failed > 0
