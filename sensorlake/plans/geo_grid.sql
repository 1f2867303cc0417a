-- 10-degree heat-map cells of readings with valid coordinates.
SELECT CAST(floor(latitude / 10) AS INTEGER) AS cell_lat, CAST(floor(longitude / 10) AS INTEGER) AS cell_lon,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors, avg(temperature) AS avg_temperature,
       count(*) FILTER (WHERE anomaly_prediction >= 0.8) AS anomalies
FROM {{pivot_points}} w
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2
