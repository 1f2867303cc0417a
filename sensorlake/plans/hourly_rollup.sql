-- Hourly count, mean, min and max per sensor and field (non-null values), labelled by the hour's end.
WITH w AS (SELECT * FROM {{pivot_points}} p), l AS (
  UNPIVOT w ON temperature, humidity, status_flag, status_prediction, anomaly_prediction,
              humidity_prediction, latitude, longitude INTO NAME field VALUE value
)
SELECT sensor_id, make_timestamp((epoch_us(time) // 3600000000 + 1) * 3600000000) AS bucket_end,
       field, count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3
