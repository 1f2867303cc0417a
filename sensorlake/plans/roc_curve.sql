-- ROC points of the anomaly score against the status flag at thresholds 0.00 .. 1.00, with trapezoid AUC.
WITH r AS (
  SELECT status_flag AS label, anomaly_prediction AS score FROM {{pivot_points}} w
  WHERE status_flag IS NOT NULL AND anomaly_prediction IS NOT NULL
), t AS (
  SELECT k, k / 100.0::DOUBLE AS threshold FROM range(0, 101) tk(k)
), pts AS (
  SELECT t.threshold,
         CASE WHEN (SELECT count(*) FROM r WHERE label = 1) > 0 THEN
           (SELECT count(*) FROM r WHERE label = 1 AND score >= t.threshold)::DOUBLE / (SELECT count(*) FROM r WHERE label = 1) END AS tpr,
         CASE WHEN (SELECT count(*) FROM r WHERE label = 0) > 0 THEN
           (SELECT count(*) FROM r WHERE label = 0 AND score >= t.threshold)::DOUBLE / (SELECT count(*) FROM r WHERE label = 0) END AS fpr
  FROM t
), curve AS (
  SELECT fpr, tpr FROM pts UNION ALL SELECT 0.0, 0.0 UNION ALL SELECT 1.0, 1.0
), area AS (
  SELECT sum((fpr - pf) * (tpr + pt) / 2) AS auc FROM (
    SELECT fpr, tpr, lag(fpr) OVER (ORDER BY fpr, tpr) AS pf, lag(tpr) OVER (ORDER BY fpr, tpr) AS pt FROM curve) x
)
SELECT threshold, tpr, fpr, (SELECT auc FROM area) AS auc FROM pts
