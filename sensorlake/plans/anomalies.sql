-- The newest 100 readings of [2025-03-30, 2025-03-31) with anomaly score >= 0.8.
WITH wide AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS temperature,
         arg_max(value, write_seq) FILTER (WHERE field = 'humidity') AS humidity,
         arg_max(value, write_seq) FILTER (WHERE field = 'status_flag') AS status_flag,
         arg_max(value, write_seq) FILTER (WHERE field = 'anomaly_prediction') AS anomaly_prediction,
         arg_max(value, write_seq) FILTER (WHERE field = 'latitude') AS latitude,
         arg_max(value, write_seq) FILTER (WHERE field = 'longitude') AS longitude
  FROM points_utc
  WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
    AND time >= TIMESTAMP '2025-03-30 00:00:00' AND time < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY sensor_id, time
)
SELECT sensor_id, time AS timestamp, temperature, humidity, anomaly_prediction,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN printf('%.4f, %.4f', latitude, longitude) END AS location,
       CAST(trunc(status_flag) AS INTEGER) AS status_flag
FROM wide WHERE anomaly_prediction >= 0.8
ORDER BY time DESC, sensor_id ASC
LIMIT 100
