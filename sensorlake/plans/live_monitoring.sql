-- Points of good readings with placeholder scores; where readings share sensor, time and field, the last arrival wins.
WITH d AS (
  SELECT m.*, s.status_prediction, s.anomaly_prediction, s.humidity_prediction, l.latitude, l.longitude
  FROM {{parsed_messages}} m
  JOIN {{placeholder_documents}} s ON s.partition = m.partition AND s."offset" = m."offset"
  JOIN (SELECT DISTINCT location, latitude, longitude FROM {{parse_location}}) l
    ON l.location IS NOT DISTINCT FROM m.location
  WHERE NOT m.bad AND m.sensor_id IS NOT NULL AND m.ts IS NOT NULL
), p AS (
  SELECT row_id, sensor_id, ts AS time, broker_ts, partition, "offset", unnest([
    {'field': 'temperature', 'value': temperature}, {'field': 'humidity', 'value': humidity},
    {'field': 'status_flag', 'value': status_flag::DOUBLE},
    {'field': 'status_prediction', 'value': status_prediction},
    {'field': 'anomaly_prediction', 'value': anomaly_prediction},
    {'field': 'humidity_prediction', 'value': humidity_prediction},
    {'field': 'latitude', 'value': latitude}, {'field': 'longitude', 'value': longitude}]) AS f
  FROM d
)
SELECT row_id, 'sensor_data' AS measurement, sensor_id, time, f.field AS field, f.value AS value,
       CAST(time AS DATE) AS date
FROM p WHERE f.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, time, f.field ORDER BY broker_ts DESC, partition DESC, "offset" DESC) = 1
