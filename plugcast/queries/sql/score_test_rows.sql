WITH outputs AS (
    SELECT
        station_name, location_name, hour_ts,
        (SELECT sum(weight * fill_value) FROM model_terms) + coalesce(sum(weight * (amount - fill_value)), 0) AS output
    FROM core_feature_values
    LEFT JOIN model_terms USING (feature)
    WHERE split_name = 'test'
    GROUP BY station_name, location_name, hour_ts
),
ceiling AS (SELECT nullif(quantile_cont(session_count, 0.999), 0) AS cap FROM temporal_split WHERE split_name = 'train')
SELECT
    station_name, location_name, hour_ts, session_count,
    greatest(output, 0) AS predicted_session_count,
    predicted_session_count - session_count AS error,
    abs(predicted_session_count - session_count) AS abs_error,
    least(predicted_session_count, (SELECT cap FROM ceiling)) AS capped_prediction
FROM outputs
JOIN temporal_split USING (station_name, location_name, hour_ts)
