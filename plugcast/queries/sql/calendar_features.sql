WITH years AS (
    SELECT unnest(generate_series(year(min(hour_ts)), year(max(hour_ts)) + 1)) AS y FROM station_hour_panel
),
holidays AS (
    SELECT fixed + CASE isodow(fixed) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday
    FROM (
        SELECT unnest([
            make_date(y, 1, 1), make_date(y, 6, 19), make_date(y, 7, 4), make_date(y, 11, 11), make_date(y, 12, 25)
        ]) AS fixed
        FROM years
    )
    UNION ALL
    SELECT unnest([
        date_trunc('week', make_date(y, 1, 21)), date_trunc('week', make_date(y, 2, 21)),
        date_trunc('week', make_date(y, 5, 31)), date_trunc('week', make_date(y, 9, 7)),
        date_trunc('week', make_date(y, 10, 14)), date_trunc('week', make_date(y, 11, 25)) + INTERVAL 3 DAY
    ])::DATE
    FROM years
)
SELECT
    station_name, location_name, hour_ts,
    hour(hour_ts)::INTEGER AS hour,
    (isodow(hour_ts) - 1)::INTEGER AS day_of_week,
    month(hour_ts)::INTEGER AS month,
    quarter(hour_ts)::INTEGER AS quarter,
    quarter(hour_ts + INTERVAL 1 MONTH)::INTEGER AS season,
    (day_of_week >= 5)::INTEGER AS is_weekend,
    (holiday IS NOT NULL)::INTEGER AS is_holiday,
    greatest(is_weekend, is_holiday) AS is_holiday_or_weekend,
    (hour IN (7, 8, 9, 10, 16, 17, 18, 19, 20))::INTEGER AS is_peak_hour,
    sin(2 * pi() * hour / 24) AS hour_sin,
    cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin,
    cos(2 * pi() * day_of_week / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos
FROM station_hour_panel
LEFT JOIN holidays ON holiday = hour_ts::DATE
