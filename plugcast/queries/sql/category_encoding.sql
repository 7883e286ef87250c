SELECT
    *,
    CASE status
        WHEN 'frequent' THEN row_number() OVER (PARTITION BY column_name, status ORDER BY category) - 1
        WHEN 'infrequent' THEN count(*) FILTER (status = 'frequent') OVER (PARTITION BY column_name)
    END::INTEGER AS slot
FROM (
    SELECT
        column_name,
        category,
        count(*) FILTER (split_name = 'train') AS train_rows,
        CASE WHEN train_rows >= 3 THEN 'frequent' WHEN train_rows > 0 THEN 'infrequent' ELSE 'unseen' END AS status
    FROM temporal_split UNPIVOT (category FOR column_name IN (station_name, location_name))
    GROUP BY column_name, category
)
