SELECT
    task_name, model_name,
    count(*) AS row_count,
    avg(abs(predicted - actual)) AS mae,
    sqrt(avg((predicted - actual) ** 2)) AS rmse,
    100 * avg(abs((predicted - actual) / if(abs(actual) > 1e-9, actual, NULL))) AS mape_nonzero_pct,
    100 * sum(abs(predicted - actual)) / if(sum(abs(actual)) > 1e-9, sum(abs(actual)), NULL) AS wmape_pct,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(actual) = max(actual) THEN bool_and(predicted = actual)::DOUBLE
        ELSE 1 - sum((predicted - actual) ** 2) / (count(*) * var_pop(actual))
    END AS r2,
    row_number() OVER (PARTITION BY task_name ORDER BY round(rmse, 9), round(mae, 9), model_name)::INTEGER
        AS model_rank
FROM naive_baselines UNPIVOT (predicted FOR model_name IN (COLUMNS('^baseline_')))
GROUP BY task_name, model_name
