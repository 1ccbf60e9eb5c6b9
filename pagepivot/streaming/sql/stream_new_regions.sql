-- uses: classified_attributes, distinct_attributes
SELECT url, group_lv1, min(insert_time) AS first_seen, max(insert_time) AS last_seen,
       min(stored_at) AS first_stored_at
FROM classified_attributes JOIN distinct_attributes USING (url, insert_time, xpath, datatype, group_lv1)
WHERE branch = 'unmatched'
GROUP BY ALL
