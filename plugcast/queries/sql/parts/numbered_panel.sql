-- The panel with each row's number of earlier rows, and short names for the two targets.
SELECT
    *,
    row_number() OVER (PARTITION BY station_name, location_name ORDER BY hour_ts) - 1 AS earlier,
    session_count::DOUBLE AS demand,
    total_energy_kwh AS energy
FROM station_hour_panel
