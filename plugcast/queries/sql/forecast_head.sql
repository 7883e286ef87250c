SELECT
    row_number() OVER (
        ORDER BY forecast_hour_ts, station_name, location_name, forecast_step, served NULLS LAST
    )::INTEGER AS row_position,
    run_id, station_name, location_name, forecast_step, forecast_hour_ts,
    served AS predicted_session_count
FROM (SELECT *, if(isfinite(predicted_session_count), predicted_session_count, NULL) AS served FROM past_forecasts)
WHERE run_id = (SELECT max(run_id) FROM past_forecasts)
QUALIFY row_position <= 500
