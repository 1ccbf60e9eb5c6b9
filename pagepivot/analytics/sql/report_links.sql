WITH blanked AS (
    SELECT DISTINCT url, insert_time, pivot_class, coalesce(group_lv2, '') AS group_lv2, key_gp2,
           coalesce(href, '') AS href, coalesce(text, '') AS text
    FROM report_history
), cells AS (
    SELECT *, list_filter(string_split(href, '||'), lambda entry: entry <> '') AS links,
           list_filter(string_split(text, '||'), lambda entry: entry <> '') AS texts
    FROM blanked
)
SELECT url, insert_time, pivot_class, group_lv2, key_gp2, link_no,
       links[link_no] AS link,
       IF(len(links) = len(texts), texts[link_no], coalesce(array_to_string(texts, ' '), '')) AS label
FROM (SELECT *, generate_subscripts(links, 1) AS link_no FROM cells)
