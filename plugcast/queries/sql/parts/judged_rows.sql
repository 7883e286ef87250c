-- Every raw row, parsed, with the reason for which cleaning drops it.
WITH pieces AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(session_date.text, '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(session_date.text, '%m/%d/%Y')
            WHEN regexp_full_match(session_date.text, '\d{4}-\d\d-\d\d(T00:00:00\.000)?')
                THEN try_strptime(left(session_date.text, 10), '%Y-%m-%d')
        END AS midnight,
        CASE WHEN regexp_full_match(connected_time.text, '\d{1,3}:[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST(connected_time.text AS INTERVAL) END AS plugged_in,
        CASE WHEN regexp_full_match(disconnected_time.text, '\d{1,3}:[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST(disconnected_time.text AS INTERVAL) END AS unplugged,
        row_number() OVER (
            PARTITION BY
                session_date.raw, station_name.raw, location_name.raw, country.raw, charge_box_id.raw,
                connector_id.raw, driver_id.raw, id_tag.raw, connected_time.raw, disconnected_time.raw,
                session_status.raw, invalidity_reason.raw,
                charge_duration_min.number, if(charge_duration_min.number IS NULL, charge_duration_min.raw, NULL),
                connected_duration_min.number, if(connected_duration_min.number IS NULL, connected_duration_min.raw, NULL),
                energy_provided_kwh.number, if(energy_provided_kwh.number IS NULL, energy_provided_kwh.raw, NULL)
        ) AS occurrence
    FROM raw_cells
),
typed AS (
    SELECT
        pieces AS cells,
        occurrence,
        nullif(nullif(station_name.text, ''), 'nan') AS station_name,
        nullif(nullif(location_name.text, ''), 'nan') AS location_name,
        nullif(driver_id.text, '') AS driver_id,
        midnight + plugged_in AS session_start,
        if(midnight + unplugged <= midnight + plugged_in, 1, 0) AS parsed_overnight_session,
        midnight + unplugged + to_days(parsed_overnight_session) AS session_end,
        date_diff('microsecond', session_start, session_end) / 60e6 AS actual_connected_duration_min,
        charge_duration_min.number AS charge_duration_min,
        connected_duration_min.number AS connected_duration_min,
        energy_provided_kwh.number AS energy_provided_kwh
    FROM pieces
)
SELECT
    *,
    CASE
        WHEN occurrence > 1 THEN 'duplicate'
        WHEN session_start IS NULL OR session_end IS NULL OR station_name IS NULL OR location_name IS NULL
            OR charge_duration_min IS NULL OR connected_duration_min IS NULL OR energy_provided_kwh IS NULL
            THEN 'incomplete'
        WHEN energy_provided_kwh < 0 OR charge_duration_min <= 0 OR charge_duration_min > connected_duration_min
            OR actual_connected_duration_min NOT BETWEEN 1 AND 10080
            THEN 'invalid'
    END AS reject_reason
FROM typed
