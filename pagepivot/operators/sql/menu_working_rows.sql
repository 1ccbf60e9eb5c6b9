-- uses: menu_counts, natural_path_order
WITH survivors AS (
    SELECT *, len(string_split(xpath, '/')) AS depth,
           min(len(string_split(xpath, '/'))) OVER (PARTITION BY url, insert_time, class_name) AS top
    FROM menu_counts
    WHERE NOT (rows_on_path = 1 AND value_in_class > 1)
      AND NOT (datatype <> 'innerHTML' AND value_on_path > 1)
), class_labels AS (
    SELECT url, insert_time, class_name, string_agg(value, '_' ORDER BY xpath) AS label
    FROM survivors
    WHERE depth = top AND datatype = 'innerHTML'
    GROUP BY ALL
)
SELECT url, insert_time, xpath, datatype, value, class_name, label,
       CASE WHEN label IS NULL THEN 1
            ELSE dense_rank() OVER (PARTITION BY url, insert_time, label ORDER BY place) END AS key_gp2
FROM survivors
JOIN natural_path_order USING (xpath)
LEFT JOIN class_labels USING (url, insert_time, class_name)
