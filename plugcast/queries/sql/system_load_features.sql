SELECT
    station_name, location_name,
    network_history.*,
    lag_24h_sessions / (global_lag_24h_sessions + 1) AS station_share_lag_24h,
    lag_168h_sessions / (global_lag_168h_sessions + 1) AS station_share_lag_168h,
    energy_lag_24h / (global_energy_lag_24h + 1) AS station_energy_share_lag_24h,
    energy_lag_168h / (global_energy_lag_168h + 1) AS station_energy_share_lag_168h
FROM series_lags
JOIN network_history USING (hour_ts)
