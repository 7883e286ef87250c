SELECT
    driver_id, station_name, location_name, session_start,
    charge_duration_min, connected_duration_min, energy_provided_kwh,
    greatest(0, connected_duration_min - charge_duration_min) AS idle_time_min,
    energy_provided_kwh / (charge_duration_min / 60) AS avg_power_kw,
    (isodow(session_start) >= 6)::INTEGER AS is_weekend,
    (hour(session_start) IN (7, 8, 9, 10, 16, 17, 18, 19, 20))::INTEGER AS is_peak_hour
FROM clean_sessions
WHERE driver_id IS NOT NULL
