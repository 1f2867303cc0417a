-- The document table after any stop and restart: one placeholder-scored document per ingested record.
SELECT row_id, sensor_id, timestamp, temperature, humidity, status_flag, status_prediction, anomaly_prediction,
       humidity_prediction, location
FROM {{placeholder_documents}}
