SELECT
    run_id,
    forecast_hour_ts,
    sum(predicted_session_count) AS predicted_session_count,
    count(DISTINCT (station_name, location_name)) AS series_count
FROM past_forecasts
WHERE isfinite(predicted_session_count)
GROUP BY ALL
