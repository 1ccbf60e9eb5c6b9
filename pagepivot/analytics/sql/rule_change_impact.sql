-- uses: distinct_attributes, classified_attributes, rule_file_load
WITH winners AS (
    SELECT p.*, l.draft_no, l.kind, l.class_name AS draft_class
    FROM (SELECT DISTINCT xpath, group_lv1 FROM distinct_attributes) p
    JOIN rule_file_load l ON (l.kind = 'exact' AND l.group_lv1 = p.group_lv1)
                          OR (l.kind = 'substring' AND contains(p.xpath, l.group_lv2))
    QUALIFY row_number() OVER (PARTITION BY draft_no, xpath, p.group_lv1 ORDER BY kind DESC, line_no DESC) = 1
), candidates AS (
    SELECT url, insert_time, xpath, datatype, group_lv1,
           coalesce(branch, 'dropped') AS old_branch, coalesce(class_name, '') AS old_class,
           unnest((SELECT list(draft_no) FROM rule_drafts)) AS draft_no
    FROM distinct_attributes a
    LEFT JOIN classified_attributes USING (url, insert_time, xpath, datatype, group_lv1)
    WHERE datatype IN ('href', 'innerHTML', 'text', 'alt')
      AND a.value <> '' AND NOT contains(a.value, 'javascript')
), compared AS (
    SELECT *, CASE WHEN kind = 'substring' THEN IF(datatype = 'alt', 'dropped', 'menu')
                   WHEN kind IS NULL THEN 'unmatched'
                   WHEN draft_class = 'Ignore' THEN 'ignored'
                   ELSE 'main' END AS new_branch,
           IF(new_branch IN ('dropped', 'unmatched'), '', draft_class) AS new_class
    FROM candidates LEFT JOIN winners USING (draft_no, xpath, group_lv1)
)
SELECT draft_no, old_branch, old_class, new_branch, new_class, count(*) AS attribute_rows,
       count(DISTINCT (url, insert_time)) AS snapshots, count(DISTINCT url) AS pages
FROM compared
WHERE old_branch <> new_branch OR old_class <> new_class
GROUP BY ALL
