-- Daily share of each sensor's readings whose status score and status flag fall on different sides of 0.5.
WITH r AS (
  SELECT sensor_id, CAST(time AS DATE) AS date, (status_prediction >= 0.5) <> (status_flag >= 0.5) AS differs
  FROM {{pivot_points}} w
  WHERE status_prediction IS NOT NULL AND NOT isnan(status_prediction)
    AND status_flag IS NOT NULL AND NOT isnan(status_flag)
)
SELECT sensor_id, date, count(*) AS readings, count(*) FILTER (WHERE differs) AS disagreements,
       count(*) FILTER (WHERE differs) / count(*)::DOUBLE AS share
FROM r GROUP BY sensor_id, date
