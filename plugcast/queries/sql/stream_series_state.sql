SELECT
    station_name, location_name,
    max(hour_ts) AS last_hour_ts,
    count(*) AS history_hours,
    arg_max(demand, hour_ts) AS lag_1h_sessions,
    if(count(*) > 1, list_avg(arg_max(demand, hour_ts, 24)), NULL) AS rolling_24h_sessions,
    if(count(*) > 1, list_avg(arg_max(demand, hour_ts, 168)), NULL) AS rolling_168h_sessions,
    if(count(*) > 1, avg(demand), NULL) AS station_expanding_mean,
    if(count(*) > 1, arg_max(demand_24, hour_ts), NULL) AS station_ewm_24h_sessions,
    if(count(*) > 1, arg_max(demand_72, hour_ts), NULL) AS station_ewm_72h_sessions
FROM numbered_panel
JOIN smoothed_levels USING (station_name, location_name, hour_ts)
GROUP BY station_name, location_name
