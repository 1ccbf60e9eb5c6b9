WITH RECURSIVE labelled AS MATERIALIZED (
    SELECT DISTINCT links[1] AS link, texts[1] AS label
    FROM (SELECT list_filter(string_split(href, '||'), lambda entry: entry <> '') AS links,
                 list_filter(string_split(text, '||'), lambda entry: entry <> '') AS texts
          FROM report_history
          WHERE pivot_class <> '全站分類')
    WHERE len(links) = 1 AND len(texts) = 1
), neighbours AS MATERIALIZED (
    SELECT DISTINCT a.link, b.link AS neighbour FROM labelled a JOIN labelled b USING (label)
), reached AS (
    SELECT link, link AS origin FROM neighbours GROUP BY link HAVING link = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (link) WHERE neighbour > origin
), members AS (
    SELECT link, min(origin) AS group_link FROM reached GROUP BY link
), sizes AS (
    SELECT group_link, count(DISTINCT link) AS group_links, count(DISTINCT label) AS group_labels
    FROM members JOIN labelled USING (link)
    GROUP BY group_link
)
SELECT link, group_link, group_links, group_labels FROM members JOIN sizes USING (group_link)
