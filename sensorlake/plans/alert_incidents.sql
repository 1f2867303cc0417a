-- Alert episodes that overlap at one site, directly or through others, as one incident each.
WITH site AS (
  SELECT sensor_id, arg_max(site, write_seq) FILTER (WHERE site IS NOT NULL) AS site
  FROM sensor_points GROUP BY sensor_id
), e AS (
  SELECT h.*, s.site, CASE WHEN s.site IS NULL THEN 'sensor ' || h.sensor_id ELSE 'site ' || s.site END AS place
  FROM {{alert_history}} h LEFT JOIN site s USING (sensor_id)
), o AS (
  SELECT *, max(episode_end) OVER (PARTITION BY place ORDER BY first_alert, sensor_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM e
), n AS (
  SELECT *, count(*) FILTER (WHERE ended IS NULL OR first_alert >= ended)
              OVER (PARTITION BY place ORDER BY first_alert, sensor_id) AS incident
  FROM o
)
SELECT min(first_alert) AS incident_start, arg_min(sensor_id, (first_alert, sensor_id)) AS first_sensor,
       any_value(site) AS site, max(episode_end) AS incident_end, count(DISTINCT sensor_id) AS sensors,
       count(*) AS episodes, CAST(sum(alerts) AS BIGINT) AS alerts, max(max_score) AS max_score
FROM n GROUP BY place, incident
