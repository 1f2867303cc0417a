-- Distinct records per arrival minute and the busiest whole second in each.
WITH rec AS (
  SELECT DISTINCT topic, partition, "offset", timestamp FROM messages_utc
), s AS (
  SELECT epoch_us(timestamp) // 1000000 AS sec, count(*) AS n FROM rec GROUP BY sec
)
SELECT make_timestamp((sec // 60) * 60000000) AS minute_start,
       CAST(sum(n) AS BIGINT) AS messages, CAST(max(n) AS BIGINT) AS peak_second
FROM s GROUP BY sec // 60
