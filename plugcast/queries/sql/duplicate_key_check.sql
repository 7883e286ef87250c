SELECT
    task_name, model_name, station_name, location_name, hour_ts,
    count(*) - 1 AS surplus_rows,
    count(DISTINCT (coalesce(actual, 'NaN'::DOUBLE), coalesce(predicted, 'NaN'::DOUBLE))) AS versions
FROM past_predictions
GROUP BY ALL
HAVING count(*) > 1
