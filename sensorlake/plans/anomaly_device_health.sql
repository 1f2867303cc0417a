-- The device's latest battery and signal reports at or before each anomaly.
WITH r AS (
  SELECT sensor_id, time, field, arg_max(value, write_seq) AS value FROM points_utc
  WHERE measurement = 'device_health' AND field IN ('battery_pct', 'rssi_dbm') GROUP BY sensor_id, time, field
), b AS (SELECT * FROM r WHERE field = 'battery_pct'
), s AS (SELECT * FROM r WHERE field = 'rssi_dbm'
), a AS (
  SELECT sensor_id, time, anomaly_prediction FROM {{pivot_points}} w
  WHERE anomaly_prediction >= 0.8 AND NOT isnan(anomaly_prediction)
)
SELECT a.sensor_id, a.time, a.anomaly_prediction, b.value AS battery_pct, b.time AS battery_at,
       s.value AS rssi_dbm, s.time AS rssi_at
FROM a ASOF LEFT JOIN b ON a.sensor_id = b.sensor_id AND a.time >= b.time
ASOF LEFT JOIN s ON a.sensor_id = s.sensor_id AND a.time >= s.time
