SELECT
    station_name, location_name, hour_ts,
    if(earlier >= 2, lag(demand_12) OVER series, NULL) AS station_ewm_12h_sessions,
    if(earlier >= 2, lag(demand_24) OVER series, NULL) AS station_ewm_24h_sessions,
    if(earlier >= 2, lag(demand_72) OVER series, NULL) AS station_ewm_72h_sessions,
    if(earlier >= 2, lag(demand_168) OVER series, NULL) AS station_ewm_168h_sessions,
    if(earlier >= 2, lag(energy_12) OVER series, NULL) AS station_ewm_12h_energy,
    if(earlier >= 2, lag(energy_24) OVER series, NULL) AS station_ewm_24h_energy,
    if(earlier >= 2, lag(energy_72) OVER series, NULL) AS station_ewm_72h_energy
FROM smoothed_levels
WINDOW
    series AS (PARTITION BY station_name, location_name ORDER BY hour_ts)
