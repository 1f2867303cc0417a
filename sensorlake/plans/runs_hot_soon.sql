-- Readings from 2025-03-24 on, and whether their sensor exceeds 70 degrees within the next ten minutes.
WITH f AS (
  SELECT row_id, sensor_id, ts, max(temperature) OVER (
    PARTITION BY sensor_id ORDER BY epoch_ms(ts) RANGE BETWEEN 1 FOLLOWING AND 600000 FOLLOWING) AS hottest
  FROM {{compute_features}}
)
SELECT row_id, sensor_id, ts, CAST(hottest > 70 AS INTEGER) AS will_run_hot
FROM f WHERE hottest IS NOT NULL AND ts >= TIMESTAMP '2025-03-24 00:00:00'
