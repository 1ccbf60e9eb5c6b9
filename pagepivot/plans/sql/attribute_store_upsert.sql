WITH winners AS (
    SELECT * FROM (SELECT * FROM page_attributes UNION ALL BY NAME SELECT * FROM attribute_rewrites)
    QUALIFY row_number() OVER (PARTITION BY url, insert_time, xpath, datatype
                               ORDER BY stored_at DESC, value DESC NULLS LAST) = 1
)
SELECT url, insert_time, xpath, datatype, w.value, w.stored_at,
       CASE WHEN s.stored_at IS NULL THEN 'inserted'
            WHEN s.value IS DISTINCT FROM w.value THEN 'updated'
            ELSE 'kept' END AS outcome
FROM winners w
LEFT JOIN (SELECT DISTINCT * FROM page_attributes) s USING (url, insert_time, xpath, datatype)
