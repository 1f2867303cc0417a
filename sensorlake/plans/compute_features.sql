-- Producer features recomputed per sensor: calendar fields, change since the previous reading,
-- trailing 5-minute mean (half away from zero, in exact hundredths) and status flag.
WITH r AS (
  SELECT row_id, sensor_id, ts, temperature, humidity, partition, "offset", epoch_ms(ts) AS ms,
         CAST(round(temperature * 100) AS BIGINT) AS t, CAST(round(humidity * 100) AS BIGINT) AS h
  FROM {{parsed_messages}}
  WHERE NOT bad AND sensor_id IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT *, lag(t) OVER o AS pt, lag(h) OVER o AS ph, sum(t) OVER f AS s, count(*) OVER f AS n
  FROM r
  WINDOW o AS (PARTITION BY sensor_id ORDER BY ts, partition, "offset"),
         f AS (PARTITION BY sensor_id ORDER BY ms RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW)
)
SELECT row_id, sensor_id, ts, temperature, humidity,
       CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ts) AS INTEGER) AS day_of_week,
       coalesce((t - pt) / 100.0::DOUBLE, 0.0) AS temp_change_rate,
       coalesce((h - ph) / 100.0::DOUBLE, 0.0) AS humidity_change_rate,
       sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0::DOUBLE AS avg_temp_last_5min,
       CASE WHEN temperature > 70 THEN 1 ELSE 0 END AS status_flag
FROM w
