SELECT
    side AS split_name,
    count(hour_ts) AS row_count,
    count(DISTINCT hour_ts) AS hours,
    count(DISTINCT station_name) AS stations,
    min(hour_ts) AS time_start,
    max(hour_ts) AS time_end,
    avg(session_count) AS target_mean,
    avg((session_count = 0)::INTEGER) AS target_zero_fraction
FROM (VALUES ('train'), ('test'), ('all_model_rows')) AS sides (side)
LEFT JOIN temporal_split ON side IN (split_name, 'all_model_rows')
GROUP BY side
