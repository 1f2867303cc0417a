-- Hourly mean temperature of sensor_0, sensor_1, sensor_2 (and an unknown id) over [2025-03-24, 2025-03-31); gaps null.
WITH wide AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS value
  FROM points_utc
  WHERE measurement = 'sensor_data' AND sensor_id IN ('sensor_0', 'sensor_1', 'sensor_2', 'no_such_sensor')
    AND time >= TIMESTAMP '2025-03-24 00:00:00' AND time < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY sensor_id, time
), means AS (
  SELECT sensor_id,
         make_timestamp((epoch_us(time) // 3600000000 + 1) * 3600000000) AS bucket_end,
         avg(value) AS value
  FROM wide GROUP BY ALL HAVING avg(value) IS NOT NULL
), grid AS (
  SELECT s.sensor_id, g.bucket_end
  FROM (SELECT DISTINCT sensor_id FROM means) s,
       (SELECT unnest(generate_series(TIMESTAMP '2025-03-24 01:00:00',
                                      TIMESTAMP '2025-03-31 00:00:00', INTERVAL 1 HOUR)) AS bucket_end) g
)
SELECT grid.sensor_id, grid.bucket_end, means.value
FROM grid LEFT JOIN means USING (sensor_id, bucket_end)
