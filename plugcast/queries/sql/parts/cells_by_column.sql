-- One row per cell of the log. If the log is empty, one row per column with `is_cell` false.
SELECT
    column_name,
    column_position::INTEGER AS column_position,
    cell IS NOT NULL AS is_cell,
    cell.raw,
    cell.number,
    column_name IN ('charge_duration_min', 'connected_duration_min', 'energy_provided_kwh') AS holds_numbers
FROM unnest([
    'session_date', 'station_name', 'location_name', 'country', 'charge_box_id', 'connector_id', 'driver_id',
    'id_tag', 'connected_time', 'disconnected_time', 'charge_duration_min', 'connected_duration_min',
    'energy_provided_kwh', 'session_status', 'invalidity_reason'
]) WITH ORDINALITY AS log_columns (column_name, column_position)
LEFT JOIN (UNPIVOT (SELECT * FROM raw_cells) ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
