-- Points of sensor_data at site_00 in [2025-03-10, 2025-03-17), every write.
SELECT write_seq, measurement, sensor_id, site, time, field, value
FROM points_utc
WHERE measurement = 'sensor_data' AND site = 'site_00'
  AND time >= TIMESTAMP '2025-03-10 00:00:00' AND time < TIMESTAMP '2025-03-17 00:00:00'
