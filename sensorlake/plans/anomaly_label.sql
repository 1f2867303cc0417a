-- Training rows with z-score and the anomaly label: above 80 degrees or beyond two standard deviations.
WITH s AS (
  SELECT avg(temperature) AS m, stddev_samp(temperature) AS sd FROM training_readings
), z AS (
  SELECT t.*, CASE WHEN s.sd <> 0 THEN (t.temperature - s.m) / s.sd END AS zscore
  FROM training_readings t, s
)
SELECT temperature, humidity, hour_of_day, day_of_week, temp_change_rate, humidity_change_rate,
       avg_temp_last_5min, status_flag, zscore,
       CASE WHEN coalesce(temperature > 80 OR abs(zscore) > 2, false) THEN 1 ELSE 0 END AS is_temp_anomaly
FROM z
