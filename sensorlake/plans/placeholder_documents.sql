-- Scored documents of every ingested record with the deterministic placeholder predictions.
SELECT row_id, sensor_id,
       CASE WHEN ts IS NULL THEN NULL
            ELSE strftime(ts, '%Y-%m-%d %H:%M:%S')
                 || CASE WHEN epoch_ms(ts) % 1000 = 0 THEN ''
                         ELSE '.' || rtrim(lpad(CAST(epoch_ms(ts) % 1000 AS VARCHAR), 3, '0'), '0') END END AS timestamp,
       temperature, humidity, status_flag,
       CAST(("offset" * 3571 + partition * 7919) % 10007 AS DOUBLE) / 10007 AS status_prediction,
       CAST(("offset" * 6151 + partition * 7919) % 10007 AS DOUBLE) / 10007 AS anomaly_prediction,
       humidity + CAST(("offset" * 7331 + partition * 7919) % 10007 AS DOUBLE) / 10007 * 5 - 2.5 AS humidity_prediction,
       location, partition, "offset"
FROM {{parsed_messages}}
