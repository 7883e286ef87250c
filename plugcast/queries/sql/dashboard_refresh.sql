WITH newest AS (
    SELECT max(run_id) AS run_id, sum(predicted_session_count) FILTER (isfinite(predicted_session_count)) AS total
    FROM past_forecasts
    WHERE run_id = (SELECT max(run_id) FROM past_forecasts)
)
SELECT
    task_name,
    model_name AS best_model,
    mae, rmse, r2, wmape_pct,
    count(*) OVER (PARTITION BY task_name) AS model_count,
    if(task_name = 'demand', (SELECT run_id FROM newest), NULL) AS forecast_run_id,
    if(task_name = 'demand', (SELECT total FROM newest), NULL) AS forecast_total
FROM regression_metrics
QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY round(rmse, 9), round(mae, 9), model_name) = 1
