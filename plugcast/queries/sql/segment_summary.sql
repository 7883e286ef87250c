SELECT
    user_cluster, cluster_label, description,
    count(*) AS user_count,
    sum(count(*)) OVER ()::BIGINT AS total_drivers,
    row_number() OVER (ORDER BY count(*) DESC, user_cluster) = 1 AS is_largest,
    avg(driver_profiles.session_count) AS session_count,
    avg(driver_profiles.avg_energy_kwh) AS avg_energy_kwh,
    avg(driver_profiles.total_energy_kwh) AS total_energy_kwh,
    avg(driver_profiles.avg_duration_min) AS avg_duration_min,
    avg(driver_profiles.avg_idle_min) AS avg_idle_min,
    avg(driver_profiles.avg_power_kw) AS avg_power_kw,
    avg(driver_profiles.station_count) AS station_count,
    avg(driver_profiles.location_count) AS location_count,
    avg(driver_profiles.weekend_rate) AS weekend_rate,
    avg(driver_profiles.peak_hour_rate) AS peak_hour_rate
FROM assign_segments
JOIN driver_profiles USING (driver_id)
JOIN segment_catalog USING (user_cluster, cluster_label)
GROUP BY user_cluster, cluster_label, description
