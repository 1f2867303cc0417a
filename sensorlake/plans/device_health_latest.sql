-- Latest device-health report before 2025-03-31 of each sensor: battery below 20 % or signal below -90 dBm is low.
WITH h AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'battery_pct') AS battery_pct,
         arg_max(value, write_seq) FILTER (WHERE field = 'rssi_dbm') AS rssi_dbm
  FROM points_utc WHERE measurement = 'device_health' AND sensor_id IS NOT NULL
  GROUP BY sensor_id, time
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC) AS rn
  FROM h WHERE time < TIMESTAMP '2025-03-31 00:00:00'
)
SELECT sensor_id, time AS last_report, battery_pct, rssi_dbm,
       CASE WHEN battery_pct IS NULL THEN NULL WHEN battery_pct < 20 THEN 'low' ELSE 'ok' END AS battery_state,
       CASE WHEN rssi_dbm IS NULL THEN NULL WHEN rssi_dbm < -90 THEN 'low' ELSE 'ok' END AS signal_state
FROM latest WHERE rn = 1
