SELECT *, list_avg([baseline_lag_1h, baseline_lag_24h, baseline_lag_168h]) AS baseline_blend
FROM (
    SELECT
        unnest(['demand', 'energy']) AS task_name,
        station_name, location_name, hour_ts,
        unnest([session_count, total_energy_kwh]) AS actual,
        unnest([lag_1h_sessions, energy_lag_1h]) AS baseline_lag_1h,
        unnest([lag_24h_sessions, energy_lag_24h]) AS baseline_lag_24h,
        unnest([lag_168h_sessions, energy_lag_168h]) AS baseline_lag_168h
    FROM temporal_split
    JOIN series_lags USING (station_name, location_name, hour_ts)
    WHERE split_name = 'test'
)
