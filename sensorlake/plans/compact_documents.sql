-- The document table compacted to one row per row_id after merging batch 2 (offset at or above 40 % of the partition's largest) over batch 1 (below 60 %).
WITH d AS (SELECT * FROM {{placeholder_documents}}),
top AS (SELECT partition, max("offset") AS top FROM d GROUP BY partition)
SELECT row_id, sensor_id, timestamp, temperature, humidity, status_flag, status_prediction, anomaly_prediction,
       humidity_prediction, location,
       CAST(CASE WHEN d."offset" >= top.top * 0.4 THEN 2 ELSE 1 END AS INTEGER) AS batch_id
FROM d JOIN top USING (partition)
WHERE d."offset" < top.top * 0.6 OR d."offset" >= top.top * 0.4
