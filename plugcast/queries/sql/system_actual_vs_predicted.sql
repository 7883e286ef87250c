SELECT
    task_name, model_name, hour_ts,
    count(*) AS row_count,
    sum(actual) AS actual_total,
    sum(predicted) AS predicted_total
FROM past_predictions
WHERE isfinite(actual) AND isfinite(predicted)
GROUP BY ALL
