SELECT
    station_name, location_name, hour_ts, row_position,
    coalesce(greatest(0, folds - (n - row_position) // nullif(n // (folds + 1), 0)), 0)::INTEGER AS validation_fold
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY hour_ts, station_name, location_name) AS row_position,
        count(*) OVER () AS n,
        least(5, greatest(2, count(DISTINCT hour_ts) OVER () // 48)) AS folds
    FROM temporal_split
    WHERE split_name = 'train'
)
