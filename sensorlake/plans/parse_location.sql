-- Coordinates of each ingested reading's 'lat, lon' text; nulls for anything malformed or out of range.
WITH p AS (
  SELECT row_id, location, string_split(location, ',') AS parts FROM {{parsed_messages}}
), t AS (
  SELECT row_id, location, parts, trim(parts[1]) AS a, trim(parts[2]) AS b FROM p
), v AS (
  SELECT row_id, location,
         CASE WHEN len(parts) = 2
                   AND regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(a AS DOUBLE) END AS lat,
         CASE WHEN len(parts) = 2
                   AND regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(b AS DOUBLE) END AS lon
  FROM t
)
SELECT row_id, location,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lat END AS latitude,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lon END AS longitude
FROM v
