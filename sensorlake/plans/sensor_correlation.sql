-- Pearson correlations between hourly means of each sensor over [2025-03-24, 2025-03-31).
WITH wide AS (
  SELECT sensor_id, time,
         arg_max(value, write_seq) FILTER (WHERE field = 'temperature') AS temperature,
         arg_max(value, write_seq) FILTER (WHERE field = 'humidity') AS humidity,
         arg_max(value, write_seq) FILTER (WHERE field = 'anomaly_prediction') AS anomaly_prediction,
         arg_max(value, write_seq) FILTER (WHERE field = 'humidity_prediction') AS humidity_prediction
  FROM points_utc
  WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
    AND time >= TIMESTAMP '2025-03-24 00:00:00' AND time < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY sensor_id, time
), hourly AS (
  SELECT sensor_id, epoch_us(time) // 3600000000 AS hour,
         avg(temperature) AS t, avg(humidity) AS h, avg(anomaly_prediction) AS a, avg(humidity_prediction) AS p
  FROM wide GROUP BY ALL
)
SELECT sensor_id,
       CASE WHEN regr_sxx(h, t) * regr_syy(h, t) > 0 THEN regr_sxy(h, t) / sqrt(regr_sxx(h, t) * regr_syy(h, t)) END AS temperature_humidity,
       CASE WHEN regr_sxx(a, t) * regr_syy(a, t) > 0 THEN regr_sxy(a, t) / sqrt(regr_sxx(a, t) * regr_syy(a, t)) END AS temperature_anomaly,
       CASE WHEN regr_sxx(a, h) * regr_syy(a, h) > 0 THEN regr_sxy(a, h) / sqrt(regr_sxx(a, h) * regr_syy(a, h)) END AS humidity_anomaly,
       CASE WHEN regr_sxx(p, h) * regr_syy(p, h) > 0 THEN regr_sxy(p, h) / sqrt(regr_sxx(p, h) * regr_syy(p, h)) END AS humidity_prediction_accuracy
FROM hourly GROUP BY sensor_id
