SELECT station_name, location_name, forecast_hour_ts, run_id, forecast_step, predicted_session_count
FROM past_forecasts
WHERE isfinite(predicted_session_count)
QUALIFY row_number() OVER (
    PARTITION BY station_name, location_name, forecast_hour_ts
    ORDER BY run_id DESC, predicted_session_count DESC, forecast_step
) = 1
