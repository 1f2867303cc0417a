-- Episodes of anomalous live readings, with the longest run of them and whether the episode is over.
WITH t AS (
  SELECT avg(temperature) AS m, stddev_samp(temperature) AS sd FROM training_readings
), r AS (
  SELECT sensor_id, ts, arg_max(temperature, (broker_ts, partition, "offset")) AS temperature
  FROM {{parsed_messages}} p WHERE NOT bad AND sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY sensor_id, ts
), j AS (
  SELECT r.*, coalesce(temperature > 80 OR CASE WHEN sd <> 0 THEN abs((temperature - m) / sd) > 2 END, false) AS hot
  FROM r, t
), n AS (
  SELECT *, count(*) FILTER (WHERE NOT hot) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM j
), a AS (
  SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS prev FROM n WHERE hot
), e AS (
  SELECT *, count(*) FILTER (WHERE prev IS NULL OR ts >= prev + INTERVAL 30 MINUTE)
              OVER (PARTITION BY sensor_id ORDER BY ts) AS episode
  FROM a
), l AS (
  SELECT *, count(*) OVER (PARTITION BY sensor_id, episode, run) AS length FROM e
)
SELECT sensor_id, min(ts) AS first_alert, max(ts) AS last_alert, count(*) AS alerts,
       max(temperature) AS max_temperature, max(length) AS longest_run,
       (SELECT max(ts) FROM r) >= max(ts) + INTERVAL 30 MINUTE AS closed
FROM l GROUP BY sensor_id, episode
