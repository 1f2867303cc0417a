-- Good readings above 80 degrees, one alert per ingested record.
SELECT row_id, sensor_id, ts, temperature, location, broker_ts AS arrival
FROM {{parsed_messages}}
WHERE NOT bad AND sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature > 80
