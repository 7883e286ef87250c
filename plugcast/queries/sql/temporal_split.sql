WITH warm_up AS (SELECT if(max(earlier) >= 168, 168, 24) AS needed FROM numbered_panel),
model_rows AS (SELECT * FROM numbered_panel WHERE earlier >= (SELECT needed FROM warm_up)),
hours AS (SELECT list(DISTINCT hour_ts ORDER BY hour_ts) AS sorted, len(sorted) AS n FROM model_rows),
boundary AS (SELECT sorted[least(greatest(1, 4 * n // 5), n - 1) + 1] AS cutoff FROM hours)
SELECT
    station_name, location_name, hour_ts, session_count, total_energy_kwh,
    if(hour_ts < (SELECT cutoff FROM boundary), 'train', 'test') AS split_name,
    (SELECT cutoff FROM boundary) AS cutoff,
    (SELECT 'lag_' || needed || 'h_sessions' FROM warm_up) AS required_history_lag
FROM model_rows
