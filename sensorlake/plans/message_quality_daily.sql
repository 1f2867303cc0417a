-- Daily quality counts of distinct records by UTC arrival date.
WITH p AS (
  SELECT *, string_split(location, ',') AS parts FROM {{parsed_messages}}
), v AS (
  SELECT *, len(parts) = 2
            AND regexp_full_match(trim(parts[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            AND regexp_full_match(trim(parts[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            AND TRY_CAST(trim(parts[1]) AS DOUBLE) BETWEEN -90 AND 90
            AND TRY_CAST(trim(parts[2]) AS DOUBLE) BETWEEN -180 AND 180 AS loc_ok
  FROM p
), q AS (
  SELECT CAST(broker_ts AS DATE) AS date, count(*) AS records,
         count(*) FILTER (WHERE reason = 'null_value') AS null_value,
         count(*) FILTER (WHERE reason = 'not_json') AS not_json,
         count(*) FILTER (WHERE reason = 'wrong_type') AS wrong_type,
         count(*) FILTER (WHERE NOT bad AND ts IS NULL) AS no_timestamp,
         count(*) FILTER (WHERE NOT bad AND (location IS NULL OR location = '')) AS no_location,
         count(*) FILTER (WHERE NOT bad AND location <> '' AND NOT coalesce(loc_ok, false)) AS bad_location
  FROM v GROUP BY 1
), l AS (
  SELECT CAST(arrival AS DATE) AS date, count(*) AS late
  FROM {{flag_late_readings}} WHERE late GROUP BY 1
)
SELECT q.date, records, null_value, not_json, wrong_type, no_timestamp, no_location, bad_location,
       CAST(coalesce(l.late, 0) AS BIGINT) AS late
FROM q LEFT JOIN l USING (date)
