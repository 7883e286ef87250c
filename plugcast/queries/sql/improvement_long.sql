SELECT task_name, unnest(['baseline', 'best']) AS model_role, unnest([baseline_r2, best_r2]) AS r2
FROM gain_over_baseline
