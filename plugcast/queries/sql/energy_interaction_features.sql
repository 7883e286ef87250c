SELECT
    station_name, location_name, hour_ts,
    energy_lag_1h * hour_sin AS energy_lag_1h_x_hour_sin,
    energy_lag_1h * hour_cos AS energy_lag_1h_x_hour_cos,
    energy_lag_24h * hour_sin AS energy_lag_24h_x_hour_sin,
    energy_lag_24h * hour_cos AS energy_lag_24h_x_hour_cos,
    energy_lag_168h * hour_sin AS energy_lag_168h_x_hour_sin,
    energy_lag_168h * hour_cos AS energy_lag_168h_x_hour_cos,
    energy_lag_24h * dow_sin AS energy_lag_24h_x_dow_sin,
    energy_lag_24h * dow_cos AS energy_lag_24h_x_dow_cos,
    energy_rolling_3h_mean * hour_sin AS energy_rolling_3h_mean_x_hour_sin,
    energy_rolling_6h_mean * hour_cos AS energy_rolling_6h_mean_x_hour_cos,
    energy_rolling_24h_mean * is_weekend AS energy_rolling_24h_mean_x_is_weekend,
    energy_rolling_168h_mean * is_holiday AS energy_rolling_168h_mean_x_is_holiday,
    energy_lag_1h / (lag_1h_sessions + 1) AS energy_per_session_lag_1h,
    energy_lag_24h / (lag_24h_sessions + 1) AS energy_per_session_lag_24h,
    energy_lag_168h / (lag_168h_sessions + 1) AS energy_per_session_lag_168h,
    energy_lag_1h / (occupied_minutes_lag_1h + 1) AS energy_per_occupied_min_lag_1h,
    energy_lag_24h / (occupied_minutes_lag_24h + 1) AS energy_per_occupied_min_lag_24h,
    energy_lag_168h / (occupied_minutes_lag_168h + 1) AS energy_per_occupied_min_lag_168h,
    energy_rolling_24h_mean / (rolling_24h_sessions + 1) AS energy_rolling_24h_per_session_rolling_24h,
    energy_rolling_24h_mean / (60 * rolling_24h_occupancy + 1) AS energy_rolling_24h_per_occupied_min_rolling_24h
FROM calendar_features
JOIN series_lags USING (station_name, location_name, hour_ts)
JOIN rolling_demand USING (station_name, location_name, hour_ts)
JOIN rolling_energy USING (station_name, location_name, hour_ts)
