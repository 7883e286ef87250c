SELECT
    reject_reason,
    cells.session_date.raw AS session_date,
    cells.station_name.raw AS station_name,
    cells.location_name.raw AS location_name,
    cells.driver_id.raw AS driver_id,
    cells.connected_time.raw AS connected_time,
    cells.disconnected_time.raw AS disconnected_time,
    charge_duration_min, connected_duration_min, energy_provided_kwh
FROM judged_rows
WHERE reject_reason IS NOT NULL
