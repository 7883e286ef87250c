SELECT
    driver_id,
    count(*) AS session_count,
    avg(energy_provided_kwh) AS avg_energy_kwh,
    sum(energy_provided_kwh) AS total_energy_kwh,
    avg(charge_duration_min) AS avg_duration_min,
    avg(connected_duration_min) AS avg_connected_min,
    avg(connected_duration_min - charge_duration_min) AS avg_idle_min,
    avg(energy_provided_kwh / (charge_duration_min / 60)) AS avg_power_kw,
    count(DISTINCT station_name) AS station_count,
    count(DISTINCT location_name) AS location_count,
    avg((isodow(session_start) >= 6)::INTEGER) AS weekend_rate,
    avg((hour(session_start) IN (7, 8, 9, 10, 16, 17, 18, 19, 20))::INTEGER) AS peak_hour_rate
FROM clean_sessions
WHERE driver_id IS NOT NULL
GROUP BY driver_id
HAVING isfinite(total_energy_kwh) AND isfinite(avg_connected_min) AND isfinite(avg_power_kw)
