-- Hourly means, anomalies, last reading and last write of each sensor, from all points at once.
WITH w AS (
  SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS bucket_end, * EXCLUDE (sensor_id)
  FROM {{pivot_points}} p
), l AS (
  SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS bucket_end, max(write_seq) AS last_write
  FROM points_utc WHERE measurement = 'sensor_data' GROUP BY 1, 2
)
SELECT sensor_id, bucket_end, count(*) AS readings,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS humidity,
       avg(anomaly_prediction) FILTER (WHERE NOT isnan(anomaly_prediction)) AS anomaly_prediction,
       avg(humidity_prediction) FILTER (WHERE NOT isnan(humidity_prediction)) AS humidity_prediction,
       count(*) FILTER (WHERE anomaly_prediction >= 0.8 AND NOT isnan(anomaly_prediction)) AS anomalies,
       max(time) AS last_reading, max(last_write) AS last_write
FROM w JOIN l USING (sensor_id, bucket_end) GROUP BY sensor_id, bucket_end
