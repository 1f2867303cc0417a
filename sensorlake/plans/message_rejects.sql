-- Quarantined records: bad ones with raw text, reason and sorted wrong fields.
SELECT partition, "offset", broker_ts, raw, reason, wrong_fields
FROM {{parsed_messages}}
WHERE bad
