-- Raw log records as text, copies kept.
SELECT topic, partition, "offset", timestamp AS broker_ts,
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text
FROM messages_utc
