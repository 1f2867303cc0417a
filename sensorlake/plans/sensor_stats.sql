-- Per-sensor statistics over [2025-03-30, 2025-03-31): count, mean of hourly means, latest time and location.
WITH wide AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS temperature,
         arg_max(value, write_seq) FILTER (WHERE field = 'humidity') AS humidity,
         arg_max(value, write_seq) FILTER (WHERE field = 'anomaly_prediction') AS anomaly_prediction,
         arg_max(value, write_seq) FILTER (WHERE field = 'latitude') AS latitude,
         arg_max(value, write_seq) FILTER (WHERE field = 'longitude') AS longitude
  FROM points_utc
  WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
    AND time >= TIMESTAMP '2025-03-30 00:00:00' AND time < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY sensor_id, time
), hourly AS (
  SELECT sensor_id, epoch_us(time) // 3600000000 AS hour, count(*) AS n,
         avg(temperature) AS t, avg(humidity) AS h, avg(anomaly_prediction) AS a
  FROM wide GROUP BY sensor_id, hour
), latest AS (
  SELECT sensor_id, max(time) AS last_reading,
         arg_max_null(latitude, time) AS lat, arg_max_null(longitude, time) AS lon
  FROM wide GROUP BY sensor_id
), agg AS (
  SELECT sensor_id, sum(n)::BIGINT AS reading_count, avg(t) AS avg_temperature,
         avg(h) AS avg_humidity, avg(a) AS avg_anomaly_score
  FROM hourly GROUP BY sensor_id
)
SELECT agg.sensor_id, reading_count, avg_temperature, avg_humidity, avg_anomaly_score, last_reading,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN printf('%.4f, %.4f', lat, lon) END AS location
FROM agg JOIN latest USING (sensor_id)
