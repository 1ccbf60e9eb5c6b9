WITH paths AS (
    SELECT DISTINCT xpath, string_split(xpath, '/') AS steps FROM error_xpaths
), anchored AS (
    SELECT *, list_filter(range(2, len(steps) + 1), lambda i:
                  regexp_matches(steps[i], '^(a|form|h2|h3|h4|img|li|p|span|ul)')) AS anchors
    FROM paths
), cuts AS (
    SELECT *, coalesce(anchors[1] - 1, len(steps)) AS region_end,
           list_max(list_filter(anchors, lambda i:
               i > anchors[1] AND regexp_full_match(steps[i - 1], '(li|ul)(\[\d+\])?'))) - 1 AS list_end
    FROM anchored
)
SELECT xpath,
       array_to_string(steps[:region_end], '/') AS group_lv1,
       coalesce(array_to_string(steps[:list_end], '/'), '') AS group_lv2,
       CASE WHEN list_end IS NOT NULL THEN '/' || array_to_string(steps[list_end + 1:], '/')
            ELSE coalesce(array_to_string(steps[region_end + 1:], '/'), '') END AS sub_xpath,
       len(steps) AS depth,
       regexp_replace(steps[-1], '\[\d+\]$', '') AS last_tag,
       coalesce(array_to_string(list_slice(steps, 1, len(steps) - 1), '/'), '') AS parent_path
FROM cuts
