-- Each sensor's latest good reading (greatest ts, then partition, then offset) and its reading count.
WITH r AS (
  SELECT * FROM {{parsed_messages}} WHERE NOT bad AND sensor_id IS NOT NULL AND ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS readings
  FROM r
)
SELECT sensor_id, row_id, ts, temperature, humidity, status_flag, location, readings
FROM ranked WHERE rn = 1
