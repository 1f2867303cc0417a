-- Runs of at least 2 consecutive readings per sensor with score >= 0.8 (a null score breaks a run).
WITH r AS (
  SELECT sensor_id, time, anomaly_prediction, coalesce(anomaly_prediction >= 0.8, false) AS a,
         row_number() OVER (PARTITION BY sensor_id ORDER BY time) AS rn
  FROM {{pivot_points}} w
), g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY sensor_id, a ORDER BY time) AS grp FROM r
)
SELECT sensor_id, min(time) AS run_start, max(time) AS run_end, count(*) AS length,
       max(anomaly_prediction) AS max_score
FROM g WHERE a GROUP BY sensor_id, grp HAVING count(*) >= 2
