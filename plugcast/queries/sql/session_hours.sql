SELECT
    station_name, location_name, session_start, session_end, hour_ts,
    (hour_ts <= session_start)::INTEGER AS session_starts,
    date_diff('microsecond', greatest(session_start, hour_ts), least(session_end, hour_ts + INTERVAL 1 HOUR)) / 60e6
        AS occupied_minutes,
    energy_provided_kwh * occupied_minutes / actual_connected_duration_min AS total_energy_kwh,
    charge_duration_min
FROM (
    SELECT *, unnest(range(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS hour_ts
    FROM clean_sessions
)
