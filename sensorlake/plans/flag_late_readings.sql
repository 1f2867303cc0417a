-- Readings arriving after a newer reading of the same sensor (arrival order: broker time, partition, offset).
WITH r AS (
  SELECT * FROM {{parsed_messages}} WHERE NOT bad AND sensor_id IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT *, max(ts) OVER (PARTITION BY sensor_id ORDER BY broker_ts, partition, "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r
)
SELECT row_id, sensor_id, ts, broker_ts AS arrival, coalesce(ts < prior_max, false) AS late,
       CAST(CASE WHEN ts < prior_max THEN epoch_ms(prior_max) - epoch_ms(ts) ELSE 0 END AS BIGINT) AS lateness_ms
FROM w
