SELECT
    run_id,
    forecast_hour_ts::DATE AS forecast_date,
    station_name, location_name,
    sum(predicted_session_count) AS predicted_sessions,
    count(*) AS hour_rows,
    row_number() OVER (
        PARTITION BY run_id, forecast_date ORDER BY round(predicted_sessions, 9) DESC, station_name, location_name
    )::INTEGER AS day_rank
FROM past_forecasts
WHERE isfinite(predicted_session_count)
GROUP BY run_id, forecast_date, station_name, location_name
