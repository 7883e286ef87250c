SELECT
    station_name, location_name, driver_id, session_start, session_end, parsed_overnight_session,
    charge_duration_min, connected_duration_min, energy_provided_kwh,
    actual_connected_duration_min,
    cells.country.raw AS country,
    cells.charge_box_id.raw AS charge_box_id,
    cells.connector_id.raw AS connector_id,
    cells.id_tag.raw AS id_tag,
    cells.session_status.raw AS session_status,
    cells.invalidity_reason.raw AS invalidity_reason
FROM judged_rows
WHERE reject_reason IS NULL
