-- Alert episodes per sensor: readings with score >= 0.8, a new episode after 30 or more quiet minutes.
WITH a AS (
  SELECT sensor_id, time, anomaly_prediction, temperature,
         lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS prev
  FROM {{pivot_points}} w WHERE anomaly_prediction >= 0.8
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(time) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY time) AS episode
  FROM a
)
SELECT sensor_id, min(time) AS first_alert, max(time) AS last_alert,
       max(time) + INTERVAL 30 MINUTE AS episode_end, count(*) AS alerts,
       max(anomaly_prediction) AS max_score, max(temperature) AS max_temperature
FROM s GROUP BY sensor_id, episode
