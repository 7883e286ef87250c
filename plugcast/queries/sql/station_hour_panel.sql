WITH spine AS (
    SELECT station_name, location_name, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM session_hours
    GROUP BY station_name, location_name
)
SELECT
    station_name, location_name, hour_ts,
    count(session_start) AS session_count,
    coalesce(sum(session_starts), 0)::BIGINT AS session_starts,
    coalesce(sum(total_energy_kwh), 0) AS total_energy_kwh,
    coalesce(sum(occupied_minutes), 0) AS occupied_minutes,
    coalesce(avg(charge_duration_min), 0) AS avg_duration_min,
    coalesce(sum(occupied_minutes), 0) / 60 AS occupancy_rate_proxy
FROM spine
LEFT JOIN session_hours USING (station_name, location_name, hour_ts)
GROUP BY station_name, location_name, hour_ts
