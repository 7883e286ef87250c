SELECT
    station_name, location_name, hour_ts,
    avg(predicted) FILTER (model_name = 'boosted_squared') AS squared_prediction,
    avg(predicted) FILTER (model_name = 'boosted_wide') AS wide_prediction,
    greatest(0, (squared_prediction + wide_prediction) / 2) AS blended_prediction
FROM past_predictions
WHERE task_name = 'demand' AND isfinite(predicted)
GROUP BY station_name, location_name, hour_ts
HAVING squared_prediction IS NOT NULL AND wide_prediction IS NOT NULL
