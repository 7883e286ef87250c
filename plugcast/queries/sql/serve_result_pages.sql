WITH ranking AS (
    SELECT
        'comparison' AS page,
        row_number() OVER (ORDER BY round(rmse, 9), round(mae, 9), model_name)::INTEGER AS row_position,
        model_name, mae, rmse, r2
    FROM regression_metrics
    WHERE task_name = 'demand'
)
SELECT * FROM ranking
UNION ALL BY NAME
SELECT
    'predictions' AS page,
    row_number() OVER (ORDER BY hour_ts, station_name, location_name, predicted, actual)::INTEGER AS row_position,
    model_name, station_name, location_name, hour_ts, actual, predicted,
    predicted - actual AS error,
    abs(predicted - actual) AS abs_error
FROM past_predictions
WHERE task_name = 'demand' AND isfinite(actual) AND isfinite(predicted)
    AND model_name = (SELECT model_name FROM ranking WHERE ranking.row_position = 1)
QUALIFY row_position <= 500
UNION ALL BY NAME
SELECT
    'daily' AS page,
    row_number() OVER (ORDER BY forecast_date, day_rank)::INTEGER AS row_position,
    forecast_date, station_name, location_name, predicted_sessions
FROM daily_station_forecast
WHERE run_id = (SELECT max(run_id) FROM past_forecasts)
QUALIFY row_position <= 100
