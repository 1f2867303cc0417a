-- Offsets and broker times covered per topic partition.
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM messages_utc
GROUP BY topic, partition
