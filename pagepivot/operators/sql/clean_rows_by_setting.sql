-- The clean main rows, under the default settings and under the two options.
-- uses: classified_attributes, natural_path_order
WITH main AS (
    SELECT *, unnest([false, true]) AS with_options FROM classified_attributes WHERE branch = 'main'
), ordered AS (
    SELECT *, regexp_replace(xpath, '/?[^/]*$', '') AS parent,
           contains(value, '?') AND (datatype = 'href' OR NOT with_options) AS cut,
           row_number() OVER (PARTITION BY with_options, url, insert_time
                              ORDER BY IF(with_options, 0, place), xpath, datatype) - 1 AS row_key
    FROM main JOIN natural_path_order USING (xpath)
), reduced AS (
    SELECT with_options, url, insert_time, row_key,
           CASE WHEN datatype = 'alt' AND EXISTS (
                    SELECT 1 FROM main m
                    WHERE m.url = o.url AND m.insert_time = o.insert_time AND m.xpath = o.parent)
                THEN parent ELSE xpath END AS xpath,
           IF(datatype = 'href', 'href', 'text') AS datatype, class_name, group_lv2, sub_xpath,
           IF(cut, split_part(value, '?', 1), value) AS value,
           IF(cut, substr(value, strpos(value, '?') + 1), '') AS sub_url
    FROM ordered o
)
SELECT * FROM reduced
QUALIFY row_number() OVER (PARTITION BY with_options, url, insert_time, class_name, value
                           ORDER BY row_key) = 1
