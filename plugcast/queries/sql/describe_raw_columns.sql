SELECT
    column_name,
    sum(occurrences)::BIGINT AS value_count,
    nullif(count(raw), 0) AS unique_count,
    first(raw ORDER BY occurrences DESC, raw) AS top_value,
    nullif(max(occurrences), 0) AS top_count
FROM (SELECT column_name, raw, count(raw) AS occurrences FROM cells_by_column WHERE NOT holds_numbers GROUP BY ALL)
GROUP BY column_name
UNION ALL BY NAME
SELECT
    column_name,
    count(number) AS value_count,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM cells_by_column
WHERE holds_numbers
GROUP BY column_name
