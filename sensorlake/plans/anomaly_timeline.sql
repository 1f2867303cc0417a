-- Hourly temperature per sensor with anomalous hours (score >= 0.8) marked.
SELECT sensor_id, make_timestamp((epoch_us(time) // 3600000000 + 1) * 3600000000) AS bucket_end,
       avg(temperature) AS temperature,
       count(*) FILTER (WHERE anomaly_prediction >= 0.8) AS anomalies,
       max(anomaly_prediction) AS max_score,
       count(*) FILTER (WHERE anomaly_prediction >= 0.8) > 0 AS flagged
FROM {{pivot_points}} w
GROUP BY 1, 2
