-- uses: distinct_attributes, rules_by_kind, rule_matches
SELECT rule_no, kind, count(url) AS matched_rows, count(*) FILTER (wins) AS won_rows,
       count(DISTINCT url) FILTER (wins) AS pages, max(insert_time) FILTER (wins) AS last_won,
       CASE WHEN matched_rows = 0 THEN 'dead' WHEN won_rows = 0 THEN 'shadowed' ELSE 'live' END AS status
FROM (SELECT rule_no, kind FROM rules_by_kind)
LEFT JOIN rule_matches USING (rule_no, kind)
LEFT JOIN distinct_attributes USING (xpath, group_lv1)
GROUP BY rule_no, kind
