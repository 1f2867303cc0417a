-- Good readings as temperature and humidity points with their UTC date.
WITH r AS (
  SELECT * FROM {{parsed_messages}} WHERE NOT bad AND sensor_id IS NOT NULL AND ts IS NOT NULL
)
SELECT row_id, 'sensor_data' AS measurement, sensor_id, ts AS time, 'temperature' AS field,
       temperature AS value, CAST(ts AS DATE) AS date FROM r
UNION ALL
SELECT row_id, 'sensor_data', sensor_id, ts, 'humidity', humidity, CAST(ts AS DATE) FROM r
