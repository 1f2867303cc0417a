-- Devices behind the log: ids without outer spaces and with A-Z in lower case.
WITH r AS (
  SELECT translate(trim(m.sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS device,
         m.sensor_id, m.ts, m.partition, m."offset", l.latitude, l.longitude
  FROM {{parsed_messages}} m JOIN {{parse_location}} l USING (row_id)
  WHERE NOT m.bad AND m.sensor_id IS NOT NULL AND m.ts IS NOT NULL
)
SELECT device, list_sort(list(DISTINCT sensor_id)) AS spellings, count(*) AS readings,
       min(ts) AS first_seen, max(ts) AS last_seen,
       first(latitude ORDER BY ts DESC, partition DESC, "offset" DESC) FILTER (latitude IS NOT NULL) AS latitude,
       first(longitude ORDER BY ts DESC, partition DESC, "offset" DESC) FILTER (latitude IS NOT NULL) AS longitude
FROM r GROUP BY device
