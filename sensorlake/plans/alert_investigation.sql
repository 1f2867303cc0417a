-- Alert episodes with the last normal reading before, the first one after, and other sensors alerting meanwhile.
WITH w AS MATERIALIZED (
  SELECT * FROM {{pivot_points}} p
), e AS MATERIALIZED (
  SELECT sensor_id, first_alert, last_alert, episode_end FROM {{alert_history}} h
), n AS MATERIALIZED (
  SELECT sensor_id, time, temperature, humidity FROM w WHERE anomaly_prediction < 0.8
), b AS (
  SELECT e.*, n.time AS normal_before, n.temperature AS temperature_before, n.humidity AS humidity_before
  FROM e ASOF LEFT JOIN n ON e.sensor_id = n.sensor_id AND e.first_alert > n.time
), o AS (
  SELECT e.sensor_id, e.first_alert, count(DISTINCT x.sensor_id) AS others
  FROM e JOIN e x ON x.sensor_id <> e.sensor_id AND x.first_alert < e.episode_end AND e.first_alert < x.episode_end
  GROUP BY e.sensor_id, e.first_alert
)
SELECT b.sensor_id, b.first_alert, b.last_alert, b.episode_end, normal_before, temperature_before, humidity_before,
       n.time AS recovered_at, coalesce(others, 0) AS other_sensors
FROM b ASOF LEFT JOIN n ON b.sensor_id = n.sensor_id AND b.last_alert < n.time
LEFT JOIN o ON o.sensor_id = b.sensor_id AND o.first_alert = b.first_alert
