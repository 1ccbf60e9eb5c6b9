-- Each stored path and region with every rule that matches it; one of them wins.
-- uses: distinct_attributes, rules_by_kind
SELECT p.xpath, p.group_lv1, r.rule_no, r.kind, r.class_name, r.group_lv2 AS rule_path,
       row_number() OVER (PARTITION BY p.xpath, p.group_lv1 ORDER BY r.kind DESC, r.rule_no DESC) = 1 AS wins
FROM (SELECT DISTINCT xpath, group_lv1 FROM distinct_attributes) p
JOIN rules_by_kind r ON (r.kind = 'exact' AND r.group_lv1 = p.group_lv1)
                     OR (r.kind = 'substring' AND contains(p.xpath, r.group_lv2))
