-- 15-minute bucket means of every sensor over [2025-03-30, 2025-03-31), densified and forward-filled.
WITH wide AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS temperature,
         arg_max(value, write_seq) FILTER (WHERE field = 'humidity') AS humidity,
         arg_max(value, write_seq) FILTER (WHERE field = 'anomaly_prediction') AS anomaly_score
  FROM points_utc
  WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
    AND time >= TIMESTAMP '2025-03-30 00:00:00' AND time < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY sensor_id, time
), means AS (
  SELECT sensor_id,
         least(make_timestamp((epoch_us(time) // 900000000 + 1) * 900000000),
               TIMESTAMP '2025-03-31 00:00:00') AS bucket_end,
         avg(temperature) AS temperature, avg(humidity) AS humidity, avg(anomaly_score) AS anomaly_score
  FROM wide GROUP BY ALL
), grid AS (
  SELECT s.sensor_id, g.bucket_end
  FROM (SELECT DISTINCT sensor_id FROM means) s,
       (SELECT unnest(generate_series(TIMESTAMP '2025-03-30 00:15:00',
                                      TIMESTAMP '2025-03-31 00:00:00', INTERVAL 15 MINUTE)) AS bucket_end) g
), dense AS (
  SELECT grid.sensor_id, grid.bucket_end, m.temperature, m.humidity, m.anomaly_score
  FROM grid LEFT JOIN means m USING (sensor_id, bucket_end)
)
SELECT sensor_id, bucket_end,
       last_value(temperature IGNORE NULLS) OVER w AS temperature,
       last_value(humidity IGNORE NULLS) OVER w AS humidity,
       last_value(anomaly_score IGNORE NULLS) OVER w AS anomaly_score
FROM dense
WINDOW w AS (PARTITION BY sensor_id ORDER BY bucket_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
