-- uses: link_mentions, promotion_hours
WITH shown AS (
    SELECT * FROM link_mentions JOIN promotion_hours USING (url, insert_time) WHERE pivot_class <> '全站分類'
), later AS (
    SELECT url, insert_time, link, previous_time FROM shown WHERE previous_time IS NOT NULL
), earlier AS (
    SELECT url, next_time, link, insert_time FROM shown WHERE next_time IS NOT NULL
)
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
