-- Latest reading before 2025-03-31 of each sensor against limits 70 degrees and 20-80 % humidity.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC) AS rn
  FROM {{pivot_points}} w WHERE time < TIMESTAMP '2025-03-31 00:00:00'
)
SELECT sensor_id, time AS last_reading, temperature, humidity,
       CASE WHEN temperature IS NULL THEN NULL WHEN temperature > 70 THEN 'high' ELSE 'ok' END AS temperature_state,
       CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 20 THEN 'low' WHEN humidity > 80 THEN 'high' ELSE 'ok' END AS humidity_state
FROM latest WHERE rn = 1
