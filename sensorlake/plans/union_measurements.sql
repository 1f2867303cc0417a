-- Wide rows of sensor_data and device_health stacked by column name, absent columns null.
WITH h AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'battery_pct') AS battery_pct,
         arg_max(value, write_seq) FILTER (WHERE field = 'rssi_dbm') AS rssi_dbm
  FROM points_utc WHERE measurement = 'device_health' AND sensor_id IS NOT NULL
  GROUP BY sensor_id, time
)
SELECT 'sensor_data' AS measurement, sensor_id, time, temperature, humidity, status_flag, status_prediction,
       anomaly_prediction, humidity_prediction, latitude, longitude, NULL::DOUBLE AS battery_pct, NULL::DOUBLE AS rssi_dbm
FROM {{pivot_points}} w
UNION ALL
SELECT 'device_health', sensor_id, time, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, battery_pct, rssi_dbm FROM h
