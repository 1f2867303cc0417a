-- Latest reading of each sensor in [2025-03-24, 2025-03-31), kept when its coordinates are valid.
WITH wide AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS temperature,
         arg_max(value, write_seq) FILTER (WHERE field = 'humidity') AS humidity,
         arg_max(value, write_seq) FILTER (WHERE field = 'status_flag') AS status_flag,
         arg_max(value, write_seq) FILTER (WHERE field = 'latitude') AS latitude,
         arg_max(value, write_seq) FILTER (WHERE field = 'longitude') AS longitude
  FROM points_utc
  WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
    AND time >= TIMESTAMP '2025-03-24 00:00:00' AND time < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY sensor_id, time
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC) AS rn FROM wide
)
SELECT sensor_id, latitude, longitude, time AS last_reading,
       CAST(trunc(status_flag) AS INTEGER) AS status_flag,
       temperature AS current_temperature, humidity AS current_humidity
FROM latest
WHERE rn = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
