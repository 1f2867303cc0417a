-- Correlation of the anomaly score with temperature, humidity, predicted humidity and status flag.
WITH w AS (SELECT * FROM {{pivot_points}} p), f AS (
  SELECT 'temperature' AS factor, temperature AS x, anomaly_prediction AS y FROM w
  UNION ALL SELECT 'humidity', humidity, anomaly_prediction FROM w
  UNION ALL SELECT 'humidity_prediction', humidity_prediction, anomaly_prediction FROM w
  UNION ALL SELECT 'status_flag', status_flag, anomaly_prediction FROM w
)
SELECT factor, regr_count(y, x) AS n,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM f GROUP BY factor
