-- uses: classified_attributes, latest_snapshot
WITH items AS (
    SELECT url, regexp_replace(xpath, '/a$', '') AS item_path, value AS title
    FROM classified_attributes SEMI JOIN latest_snapshot USING (url, insert_time)
    WHERE branch = 'menu' AND datatype = 'innerHTML' AND ends_with(xpath, '/a')
), relatives AS (
    SELECT i.*, o.item_path AS other_path, o.title AS other_title,
           starts_with(i.item_path, o.item_path || '/') AS above,
           starts_with(o.item_path, i.item_path || '/') AS below
    FROM items i JOIN items o USING (url)
    WHERE above OR below OR i.item_path = o.item_path
)
SELECT url, item_path, title, arg_max(other_path, length(other_path)) FILTER (above) AS parent_path,
       1 + count(*) FILTER (above) AS level,
       string_agg(other_title, ' > ' ORDER BY length(other_path)) FILTER (NOT below) AS breadcrumb,
       count(*) FILTER (below) AS descendants
FROM relatives
GROUP BY url, item_path, title
