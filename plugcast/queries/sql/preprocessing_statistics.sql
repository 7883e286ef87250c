WITH train AS (SELECT * FROM core_feature_values WHERE split_name = 'train'),
kept AS (
    SELECT feature, median(amount) AS fill_value
    FROM train
    GROUP BY feature
    HAVING count(amount) >= 0.35 * count(*) AND min(amount) < max(amount)
)
SELECT
    feature,
    fill_value,
    count(*) - count(amount) AS filled_rows,
    avg(coalesce(amount, fill_value)) AS center,
    coalesce(nullif(stddev_pop(coalesce(amount, fill_value)), 0), 1) AS spread
FROM train
JOIN kept USING (feature)
GROUP BY feature, fill_value
