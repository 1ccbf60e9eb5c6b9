WITH documents AS MATERIALIZED (
    SELECT row_number() OVER () AS document, url, insert_time, ends_with(pivot_table, '_sub') AS menu,
           from_json(try_cast(detail AS JSON), '{"columns": ["VARCHAR"], "data": [["VARCHAR"]]}') AS body
    FROM (SELECT DISTINCT * FROM audit_documents)
), lines AS (
    SELECT * EXCLUDE (body), body['columns'] AS names,
           generate_subscripts(body['data'], 1) AS line_no, unnest(body['data']) AS cells
    FROM documents
), named AS (
    SELECT document, url, insert_time, line_no, IF(menu, 'innerHTML', 'text') AS text_type,
           IF(menu, '全站分類', cells[list_position(names, 'pivot_class')]) AS pivot_class,
           cells[list_position(names, IF(menu, 'new_sub_class', 'pivot_group_lv2'))] AS group_lv2,
           cells[list_position(names, IF(menu, 'num_group', 'key_pivot_gp2_xpath'))]::BIGINT AS key_gp2,
           cells[list_position(names, 'datatype')] AS datatype,
           cells[list_position(names, 'value')] AS value
    FROM lines
    WHERE list_has_all(names, ['datatype', 'value'])
)
SELECT url, insert_time, pivot_class, group_lv2, key_gp2,
       coalesce(string_agg(value || '||', '' ORDER BY line_no) FILTER (datatype = 'href'), '') AS href,
       coalesce(string_agg(value || '||', '' ORDER BY line_no) FILTER (datatype = text_type), '') AS text
FROM named
WHERE pivot_class IS NOT NULL AND group_lv2 IS NOT NULL AND key_gp2 IS NOT NULL
GROUP BY document, url, insert_time, pivot_class, group_lv2, key_gp2
