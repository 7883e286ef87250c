SELECT
    forecast_step,
    count(session_count) AS matched_rows,
    count(*) - count(session_count) AS unmatched_rows,
    avg(abs(predicted_session_count - session_count)) AS mae,
    sqrt(avg((predicted_session_count - session_count) ** 2)) AS rmse,
    100 * sum(abs(predicted_session_count - session_count)) / nullif(sum(session_count), 0) AS wmape_pct,
    avg(predicted_session_count - session_count) AS bias
FROM (SELECT *, forecast_hour_ts AS hour_ts FROM past_forecasts WHERE isfinite(predicted_session_count))
LEFT JOIN station_hour_panel USING (station_name, location_name, hour_ts)
GROUP BY forecast_step
