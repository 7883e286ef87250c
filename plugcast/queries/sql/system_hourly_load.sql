SELECT
    hour_ts,
    sum(session_count)::BIGINT AS global_session_count,
    sum(total_energy_kwh) AS global_total_energy_kwh,
    count(*) AS series_count
FROM station_hour_panel
GROUP BY hour_ts
