WITH habits AS (
    SELECT *, coalesce(nullif(stddev_pop(own) OVER (PARTITION BY habit), 0), 1) AS spread
    FROM driver_profiles UNPIVOT (own FOR habit IN (COLUMNS(* EXCLUDE (driver_id, avg_connected_min))))
),
typical_habits AS (
    SELECT *
    FROM segment_catalog UNPIVOT (typical FOR habit IN (COLUMNS(* EXCLUDE (user_cluster, cluster_label, description))))
)
SELECT driver_id, user_cluster, cluster_label, sqrt(sum(((own - typical) / spread) ** 2)) AS center_distance
FROM habits
JOIN typical_habits USING (habit)
GROUP BY driver_id, user_cluster, cluster_label
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY round(center_distance, 9), user_cluster) = 1
