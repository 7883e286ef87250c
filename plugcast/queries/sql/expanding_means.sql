SELECT
    station_name, location_name, hour_ts,
    if(count(*) OVER series >= 2, avg(demand) OVER series, NULL) AS station_expanding_mean,
    if(count(*) OVER same_hour >= 2, avg(demand) OVER same_hour, NULL) AS station_hour_expanding_mean,
    if(count(*) OVER same_weekday >= 2, avg(demand) OVER same_weekday, NULL) AS station_dow_hour_expanding_mean,
    if(count(*) OVER same_day_type >= 2, avg(demand) OVER same_day_type, NULL) AS station_weekend_hour_expanding_mean,
    if(count(*) OVER same_month >= 2, avg(demand) OVER same_month, NULL) AS station_month_hour_expanding_mean,
    if(count(*) OVER series >= 2, avg(energy) OVER series, NULL) AS energy_station_expanding_mean,
    if(count(*) OVER same_hour >= 2, avg(energy) OVER same_hour, NULL) AS energy_station_hour_expanding_mean
FROM numbered_panel
WINDOW
    series AS (
        PARTITION BY station_name, location_name
        ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_hour AS (
        PARTITION BY station_name, location_name, hour(hour_ts)
        ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_weekday AS (
        PARTITION BY station_name, location_name, hour(hour_ts), isodow(hour_ts)
        ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_day_type AS (
        PARTITION BY station_name, location_name, hour(hour_ts), isodow(hour_ts) >= 6
        ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_month AS (
        PARTITION BY station_name, location_name, hour(hour_ts), month(hour_ts)
        ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
