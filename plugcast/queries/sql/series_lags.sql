SELECT
    station_name, location_name, hour_ts,
    lag(session_count::DOUBLE, 1) OVER series AS lag_1h_sessions,
    lag(session_count::DOUBLE, 2) OVER series AS lag_2h_sessions,
    lag(session_count::DOUBLE, 3) OVER series AS lag_3h_sessions,
    lag(session_count::DOUBLE, 6) OVER series AS lag_6h_sessions,
    lag(session_count::DOUBLE, 12) OVER series AS lag_12h_sessions,
    lag(session_count::DOUBLE, 24) OVER series AS lag_24h_sessions,
    lag(session_count::DOUBLE, 48) OVER series AS lag_48h_sessions,
    lag(session_count::DOUBLE, 72) OVER series AS lag_72h_sessions,
    lag(session_count::DOUBLE, 167) OVER series AS lag_167h_sessions,
    lag(session_count::DOUBLE, 168) OVER series AS lag_168h_sessions,
    lag(session_count::DOUBLE, 169) OVER series AS lag_169h_sessions,
    lag(session_count::DOUBLE, 336) OVER series AS lag_336h_sessions,
    lag(total_energy_kwh, 1) OVER series AS energy_lag_1h,
    lag(total_energy_kwh, 2) OVER series AS energy_lag_2h,
    lag(total_energy_kwh, 3) OVER series AS energy_lag_3h,
    lag(total_energy_kwh, 6) OVER series AS energy_lag_6h,
    lag(total_energy_kwh, 12) OVER series AS energy_lag_12h,
    lag(total_energy_kwh, 24) OVER series AS energy_lag_24h,
    lag(total_energy_kwh, 48) OVER series AS energy_lag_48h,
    lag(total_energy_kwh, 72) OVER series AS energy_lag_72h,
    lag(total_energy_kwh, 168) OVER series AS energy_lag_168h,
    lag(total_energy_kwh, 336) OVER series AS energy_lag_336h,
    lag(occupied_minutes, 1) OVER series AS occupied_minutes_lag_1h,
    lag(occupied_minutes, 24) OVER series AS occupied_minutes_lag_24h,
    lag(occupied_minutes, 168) OVER series AS occupied_minutes_lag_168h,
    lag(occupancy_rate_proxy, 1) OVER series AS occupancy_rate_lag_1h,
    lag(occupancy_rate_proxy, 24) OVER series AS occupancy_rate_lag_24h,
    lag(occupancy_rate_proxy, 168) OVER series AS occupancy_rate_lag_168h
FROM station_hour_panel
WINDOW
    series AS (PARTITION BY station_name, location_name ORDER BY hour_ts)
