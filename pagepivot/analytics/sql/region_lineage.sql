-- uses: distinct_attributes, stored_snapshots, region_moves
WITH RECURSIVE regions AS (
    SELECT DISTINCT url, insert_time, group_lv1, previous_time
    FROM distinct_attributes JOIN stored_snapshots USING (url, insert_time)
), stayers AS (
    SELECT * FROM regions r
    ANTI JOIN region_moves m
        ON m.url = r.url AND m.previous_time = r.insert_time AND m.from_region = r.group_lv1
), linked AS MATERIALIZED (
    SELECT r.*, coalesce(m.from_region, s.group_lv1) AS predecessor, (m.url IS NOT NULL)::BIGINT AS moved
    FROM regions r
    LEFT JOIN region_moves m ON m.url = r.url AND m.insert_time = r.insert_time AND m.to_region = r.group_lv1
    LEFT JOIN stayers s ON s.url = r.url AND s.insert_time = r.previous_time AND s.group_lv1 = r.group_lv1
), traced AS (
    SELECT url, insert_time, group_lv1, insert_time AS origin_time, group_lv1 AS origin_region, moved AS moves
    FROM linked
    WHERE predecessor IS NULL
    UNION ALL
    SELECT l.url, l.insert_time, l.group_lv1, origin_time, origin_region, moves + moved
    FROM traced t
    JOIN linked l ON l.url = t.url AND l.previous_time = t.insert_time AND l.predecessor = t.group_lv1
)
SELECT * FROM traced
