SELECT
    station_name, location_name, hour_ts,
    lag_1h_sessions - lag_3h_sessions AS recent_trend_1h_3h,
    lag_1h_sessions - 2 * lag_2h_sessions + lag_3h_sessions AS recent_acceleration_1h_2h_3h,
    lag_1h_sessions - lag_24h_sessions AS lag_1h_minus_24h_sessions,
    lag_24h_sessions - lag_168h_sessions AS lag_24h_minus_168h_sessions,
    energy_lag_1h - energy_lag_3h AS energy_recent_trend_1h_3h,
    energy_rolling_3h_mean - energy_rolling_24h_mean AS energy_recent_vs_daily_delta,
    energy_rolling_24h_mean - energy_rolling_168h_mean AS energy_daily_vs_weekly_delta,
    lag_1h_sessions / (lag_3h_sessions + 1) AS recent_ratio_1h_3h,
    lag_1h_sessions / (lag_24h_sessions + 1) AS lag_1h_to_24h_ratio,
    lag_24h_sessions / (lag_168h_sessions + 1) AS lag_24h_to_168h_ratio,
    rolling_24h_sessions / (rolling_168h_sessions + 1) AS rolling_24h_to_168h_ratio,
    energy_lag_1h / (energy_lag_24h + 1) AS energy_lag_1h_to_24h_ratio,
    list_avg([lag_167h_sessions, lag_168h_sessions, lag_169h_sessions]) AS lag_167h_168h_mean
FROM series_lags
JOIN rolling_demand USING (station_name, location_name, hour_ts)
JOIN rolling_energy USING (station_name, location_name, hour_ts)
