-- Hourly measured against predicted humidity per sensor, labelled by the hour's end.
SELECT sensor_id, make_timestamp((epoch_us(time) // 3600000000 + 1) * 3600000000) AS bucket_end,
       count(*) AS n, avg(humidity) AS humidity, avg(humidity_prediction) AS predicted,
       avg(humidity - humidity_prediction) AS residual,
       sqrt(avg((humidity - humidity_prediction) * (humidity - humidity_prediction))) AS rmse
FROM {{pivot_points}} w
WHERE humidity IS NOT NULL AND humidity_prediction IS NOT NULL
GROUP BY 1, 2
