-- One row per train or test row and core feature, null values included.
SELECT station_name, location_name, hour_ts, split_name, feature, amount
FROM (
    SELECT split_name, feature_table_core.*
    FROM temporal_split
    JOIN feature_table_core USING (station_name, location_name, hour_ts)
) UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (
    station_name, location_name, hour_ts, split_name, session_count, session_starts, total_energy_kwh,
    occupied_minutes, avg_duration_min, occupancy_rate_proxy
))))
