-- uses: stored_snapshots
SELECT url, insert_time, attribute_rows,
       median(attribute_rows) OVER (PARTITION BY url ORDER BY insert_time
                                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN previous_time IS NULL THEN 'first'
            WHEN attribute_rows < 0.75 * baseline THEN 'low'
            WHEN attribute_rows > 1.5 * baseline THEN 'high'
            ELSE 'normal' END AS verdict
FROM stored_snapshots
