SELECT
    station_name, location_name, hour_ts,
    if(earlier >= 3, avg(energy) OVER last_3, NULL) AS energy_rolling_3h_mean,
    if(earlier >= 3, stddev_samp(energy) OVER last_3, NULL) AS energy_rolling_3h_std,
    if(earlier >= 3, sum(energy) OVER last_3, NULL) AS energy_rolling_3h_sum,
    if(earlier >= 6, avg(energy) OVER last_6, NULL) AS energy_rolling_6h_mean,
    if(earlier >= 6, stddev_samp(energy) OVER last_6, NULL) AS energy_rolling_6h_std,
    if(earlier >= 6, sum(energy) OVER last_6, NULL) AS energy_rolling_6h_sum,
    if(earlier >= 8, avg(energy) OVER last_12, NULL) AS energy_rolling_12h_mean,
    if(earlier >= 8, stddev_samp(energy) OVER last_12, NULL) AS energy_rolling_12h_std,
    if(earlier >= 8, sum(energy) OVER last_12, NULL) AS energy_rolling_12h_sum,
    if(earlier >= 8, avg(energy) OVER last_24, NULL) AS energy_rolling_24h_mean,
    if(earlier >= 8, stddev_samp(energy) OVER last_24, NULL) AS energy_rolling_24h_std,
    if(earlier >= 8, sum(energy) OVER last_24, NULL) AS energy_rolling_24h_sum,
    if(earlier >= 8, avg(energy) OVER last_72, NULL) AS energy_rolling_72h_mean,
    if(earlier >= 8, stddev_samp(energy) OVER last_72, NULL) AS energy_rolling_72h_std,
    if(earlier >= 8, sum(energy) OVER last_72, NULL) AS energy_rolling_72h_sum,
    if(earlier >= 8, avg(energy) OVER last_168, NULL) AS energy_rolling_168h_mean,
    if(earlier >= 8, stddev_samp(energy) OVER last_168, NULL) AS energy_rolling_168h_std,
    if(earlier >= 8, sum(energy) OVER last_168, NULL) AS energy_rolling_168h_sum,
    if(earlier >= 8, avg(energy) OVER last_336, NULL) AS energy_rolling_336h_mean,
    if(earlier >= 8, stddev_samp(energy) OVER last_336, NULL) AS energy_rolling_336h_std,
    if(earlier >= 8, sum(energy) OVER last_336, NULL) AS energy_rolling_336h_sum,
    if(earlier >= 2, avg(energy) OVER last_24, NULL) AS rolling_24h_energy,
    if(earlier >= 4, avg(energy) OVER last_168, NULL) AS rolling_168h_energy,
    if(earlier >= 2, avg(occupancy_rate_proxy) OVER last_24, NULL) AS rolling_24h_occupancy,
    if(earlier >= 4, avg(occupancy_rate_proxy) OVER last_168, NULL) AS rolling_168h_occupancy
FROM numbered_panel
WINDOW
    series AS (PARTITION BY station_name, location_name ORDER BY hour_ts),
    last_3 AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_6 AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    last_12 AS (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
    last_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last_72 AS (series ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING),
    last_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING),
    last_336 AS (series ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING)
