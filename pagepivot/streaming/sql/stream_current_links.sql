-- uses: link_mentions
SELECT url, pivot_class, link, insert_time, min(key_gp2) AS best_position
FROM link_mentions m
WHERE insert_time = (SELECT max(h.insert_time) FROM report_history h WHERE h.url = m.url)
GROUP BY ALL
