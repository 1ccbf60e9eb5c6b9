WITH sets AS (
    SELECT url, insert_time, list(DISTINCT xpath) AS paths FROM page_attributes GROUP BY ALL
), pairs AS (
    SELECT *, lag(insert_time) OVER page AS previous_time, lag(paths) OVER page AS earlier,
           len(list_intersect(paths, lag(paths) OVER page)) AS kept
    FROM sets
    WINDOW page AS (PARTITION BY url ORDER BY insert_time)
)
SELECT url, insert_time, previous_time, len(paths) - kept AS added, len(earlier) - kept AS removed,
       kept, kept / (added + removed + kept) AS similarity
FROM pairs
WHERE previous_time IS NOT NULL
