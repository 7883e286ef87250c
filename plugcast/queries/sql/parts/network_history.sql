-- Lags and moving means of the totals of all stations.
SELECT
    hour_ts,
    lag(demand, 1) OVER hours AS global_lag_1h_sessions,
    lag(demand, 2) OVER hours AS global_lag_2h_sessions,
    lag(demand, 3) OVER hours AS global_lag_3h_sessions,
    lag(demand, 6) OVER hours AS global_lag_6h_sessions,
    lag(demand, 12) OVER hours AS global_lag_12h_sessions,
    lag(demand, 24) OVER hours AS global_lag_24h_sessions,
    lag(demand, 48) OVER hours AS global_lag_48h_sessions,
    lag(demand, 72) OVER hours AS global_lag_72h_sessions,
    lag(demand, 168) OVER hours AS global_lag_168h_sessions,
    lag(demand, 336) OVER hours AS global_lag_336h_sessions,
    if(earlier >= 8, avg(demand) OVER last_24, NULL) AS global_rolling_24h_sessions,
    if(earlier >= 8, avg(demand) OVER last_72, NULL) AS global_rolling_72h_sessions,
    if(earlier >= 8, avg(demand) OVER last_168, NULL) AS global_rolling_168h_sessions,
    if(earlier >= 8, avg(demand) OVER last_336, NULL) AS global_rolling_336h_sessions,
    lag(energy, 1) OVER hours AS global_energy_lag_1h,
    lag(energy, 2) OVER hours AS global_energy_lag_2h,
    lag(energy, 3) OVER hours AS global_energy_lag_3h,
    lag(energy, 6) OVER hours AS global_energy_lag_6h,
    lag(energy, 12) OVER hours AS global_energy_lag_12h,
    lag(energy, 24) OVER hours AS global_energy_lag_24h,
    lag(energy, 48) OVER hours AS global_energy_lag_48h,
    lag(energy, 72) OVER hours AS global_energy_lag_72h,
    lag(energy, 168) OVER hours AS global_energy_lag_168h,
    lag(energy, 336) OVER hours AS global_energy_lag_336h,
    if(earlier >= 3, avg(energy) OVER last_3, NULL) AS global_energy_rolling_3h_mean,
    if(earlier >= 6, avg(energy) OVER last_6, NULL) AS global_energy_rolling_6h_mean,
    if(earlier >= 8, avg(energy) OVER last_12, NULL) AS global_energy_rolling_12h_mean,
    if(earlier >= 8, avg(energy) OVER last_24, NULL) AS global_energy_rolling_24h_mean,
    if(earlier >= 8, avg(energy) OVER last_72, NULL) AS global_energy_rolling_72h_mean,
    if(earlier >= 8, avg(energy) OVER last_168, NULL) AS global_energy_rolling_168h_mean,
    if(earlier >= 8, avg(energy) OVER last_336, NULL) AS global_energy_rolling_336h_mean
FROM (
    SELECT
        hour_ts,
        row_number() OVER (ORDER BY hour_ts) - 1 AS earlier,
        global_session_count::DOUBLE AS demand,
        global_total_energy_kwh AS energy
    FROM system_hourly_load
)
WINDOW
    hours AS (ORDER BY hour_ts),
    last_3 AS (hours ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_6 AS (hours ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    last_12 AS (hours ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
    last_24 AS (hours ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last_72 AS (hours ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING),
    last_168 AS (hours ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING),
    last_336 AS (hours ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING)
