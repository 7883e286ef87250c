SELECT
    station_name, location_name, hour_ts,
    if(earlier >= 6, avg(demand) OVER last_6, NULL) AS rolling_6h_sessions,
    if(earlier >= 6, stddev_samp(demand) OVER last_6, NULL) AS rolling_6h_sessions_std,
    if(earlier >= 6, min(demand) OVER last_6, NULL) AS rolling_6h_sessions_min,
    if(earlier >= 6, max(demand) OVER last_6, NULL) AS rolling_max_6h_sessions,
    if(earlier >= 6, sum(demand) OVER last_6, NULL) AS rolling_sum_6h_sessions,
    if(earlier >= 8, avg(demand) OVER last_12, NULL) AS rolling_12h_sessions,
    if(earlier >= 8, stddev_samp(demand) OVER last_12, NULL) AS rolling_12h_sessions_std,
    if(earlier >= 8, min(demand) OVER last_12, NULL) AS rolling_12h_sessions_min,
    if(earlier >= 8, max(demand) OVER last_12, NULL) AS rolling_max_12h_sessions,
    if(earlier >= 8, sum(demand) OVER last_12, NULL) AS rolling_sum_12h_sessions,
    if(earlier >= 8, avg(demand) OVER last_24, NULL) AS rolling_24h_sessions,
    if(earlier >= 8, stddev_samp(demand) OVER last_24, NULL) AS rolling_24h_sessions_std,
    if(earlier >= 8, min(demand) OVER last_24, NULL) AS rolling_24h_sessions_min,
    if(earlier >= 8, max(demand) OVER last_24, NULL) AS rolling_max_24h_sessions,
    if(earlier >= 8, sum(demand) OVER last_24, NULL) AS rolling_sum_24h_sessions,
    if(earlier >= 8, avg(demand) OVER last_72, NULL) AS rolling_72h_sessions,
    if(earlier >= 8, stddev_samp(demand) OVER last_72, NULL) AS rolling_72h_sessions_std,
    if(earlier >= 8, min(demand) OVER last_72, NULL) AS rolling_72h_sessions_min,
    if(earlier >= 8, max(demand) OVER last_72, NULL) AS rolling_max_72h_sessions,
    if(earlier >= 8, sum(demand) OVER last_72, NULL) AS rolling_sum_72h_sessions,
    if(earlier >= 8, avg(demand) OVER last_168, NULL) AS rolling_168h_sessions,
    if(earlier >= 8, stddev_samp(demand) OVER last_168, NULL) AS rolling_168h_sessions_std,
    if(earlier >= 8, min(demand) OVER last_168, NULL) AS rolling_168h_sessions_min,
    if(earlier >= 8, max(demand) OVER last_168, NULL) AS rolling_max_168h_sessions,
    if(earlier >= 8, sum(demand) OVER last_168, NULL) AS rolling_sum_168h_sessions,
    if(earlier >= 8, avg(demand) OVER last_336, NULL) AS rolling_336h_sessions,
    if(earlier >= 8, stddev_samp(demand) OVER last_336, NULL) AS rolling_336h_sessions_std,
    if(earlier >= 8, min(demand) OVER last_336, NULL) AS rolling_336h_sessions_min,
    if(earlier >= 8, max(demand) OVER last_336, NULL) AS rolling_max_336h_sessions,
    if(earlier >= 8, sum(demand) OVER last_336, NULL) AS rolling_sum_336h_sessions
FROM numbered_panel
WINDOW
    series AS (PARTITION BY station_name, location_name ORDER BY hour_ts),
    last_6 AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    last_12 AS (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
    last_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last_72 AS (series ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING),
    last_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING),
    last_336 AS (series ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING)
