-- Features the backfill recomputes from stored readings: per sensor by microsecond time, change since the
-- previous reading and the trailing 5-minute mean (of the stored values in exact millionths, rounded once, half away from zero).
WITH w AS (SELECT * FROM {{pivot_points}} p WHERE temperature IS NOT NULL AND humidity IS NOT NULL),
r AS (
  SELECT sensor_id, time, temperature, epoch_us(time) AS us,
         CAST(round(temperature * 1000000) AS BIGINT) AS t, CAST(round(humidity * 1000000) AS BIGINT) AS h
  FROM w
), f AS (
  SELECT *, lag(t) OVER o AS pt, lag(h) OVER o AS ph, sum(t) OVER fr AS s, count(*) OVER fr AS n
  FROM r
  WINDOW o AS (PARTITION BY sensor_id ORDER BY time),
         fr AS (PARTITION BY sensor_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, time, CAST(hour(time) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(time) AS INTEGER) AS day_of_week,
       coalesce(sign(t - pt) * ((abs(t - pt) + 5000) // 10000) / 100.0::DOUBLE, 0.0) AS temp_change_rate,
       coalesce(sign(h - ph) * ((abs(h - ph) + 5000) // 10000) / 100.0::DOUBLE, 0.0) AS humidity_change_rate,
       sign(s) * ((abs(s) + 5000 * n) // (10000 * n)) / 100.0::DOUBLE AS avg_temp_last_5min
FROM f
