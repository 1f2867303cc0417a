-- One row per (topic, partition, offset) with its number of copies.
SELECT any_value(key) AS key, any_value(value) AS value, topic, partition, "offset",
       any_value(timestamp) AS timestamp, any_value(timestampType) AS timestampType, count(*) AS copies
FROM messages_utc
GROUP BY topic, partition, "offset"
