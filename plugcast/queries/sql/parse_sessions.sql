SELECT
    station_name, location_name, driver_id, session_start, session_end, parsed_overnight_session,
    charge_duration_min, connected_duration_min, energy_provided_kwh
FROM judged_rows
