SELECT
    count(*) AS panel_rows,
    count(DISTINCT station_name) AS stations,
    count(DISTINCT location_name) AS locations,
    count(DISTINCT hour_ts) AS hours,
    min(hour_ts) AS time_start,
    max(hour_ts) AS time_end,
    avg(session_count) AS mean_sessions,
    avg((session_count = 0)::INTEGER) AS session_zero_fraction,
    avg((total_energy_kwh = 0)::INTEGER) AS energy_zero_fraction,
    coalesce(sum(session_count), 0)::BIGINT AS total_active_sessions,
    coalesce(sum(total_energy_kwh), 0) AS total_energy_kwh,
    count(*) - count(DISTINCT (station_name, location_name, hour_ts)) AS duplicate_station_hours
FROM station_hour_panel
