-- Wide readings: one row per sensor and time, the latest write of each field.
SELECT sensor_id, time,
       arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS temperature,
       arg_max(value, write_seq) FILTER (WHERE field = 'humidity') AS humidity,
       arg_max(value, write_seq) FILTER (WHERE field = 'status_flag') AS status_flag,
       arg_max(value, write_seq) FILTER (WHERE field = 'status_prediction') AS status_prediction,
       arg_max(value, write_seq) FILTER (WHERE field = 'anomaly_prediction') AS anomaly_prediction,
       arg_max(value, write_seq) FILTER (WHERE field = 'humidity_prediction') AS humidity_prediction,
       arg_max(value, write_seq) FILTER (WHERE field = 'latitude') AS latitude,
       arg_max(value, write_seq) FILTER (WHERE field = 'longitude') AS longitude
FROM points_utc
WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
GROUP BY sensor_id, time
