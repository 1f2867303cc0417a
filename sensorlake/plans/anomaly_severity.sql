-- Severity band of each reading with score >= 0.8.
SELECT sensor_id, time, anomaly_prediction,
       CASE WHEN anomaly_prediction >= 0.95 THEN 'high' WHEN anomaly_prediction >= 0.9 THEN 'medium' ELSE 'low' END AS severity
FROM {{pivot_points}} w WHERE anomaly_prediction >= 0.8
