-- Distinct log records parsed with diagnostics: typed reading fields (wrong-typed read as null, measures
-- and integer fields filled with 0), raw text, broker time, reject reason and sorted wrong fields.
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", timestamp AS broker_ts, value FROM messages_utc
), txt AS (
  SELECT partition, "offset", broker_ts, CASE WHEN value IS NOT NULL THEN decode(value) END AS raw FROM rec
), obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' END, false) AS is_obj FROM txt
), kinds AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(raw, '$.sensor_id') END AS k_sensor_id,
    CASE WHEN is_obj THEN json_type(raw, '$.temperature') END AS k_temperature,
    CASE WHEN is_obj THEN json_type(raw, '$.humidity') END AS k_humidity,
    CASE WHEN is_obj THEN json_type(raw, '$.timestamp') END AS k_timestamp,
    CASE WHEN is_obj THEN json_type(raw, '$.hour_of_day') END AS k_hour_of_day,
    CASE WHEN is_obj THEN json_type(raw, '$.day_of_week') END AS k_day_of_week,
    CASE WHEN is_obj THEN json_type(raw, '$.temp_change_rate') END AS k_temp_change_rate,
    CASE WHEN is_obj THEN json_type(raw, '$.humidity_change_rate') END AS k_humidity_change_rate,
    CASE WHEN is_obj THEN json_type(raw, '$.avg_temp_last_5min') END AS k_avg_temp_last_5min,
    CASE WHEN is_obj THEN json_type(raw, '$.status_flag') END AS k_status_flag,
    CASE WHEN is_obj THEN json_type(raw, '$.location') END AS k_location
  FROM obj
), typed AS (
  SELECT partition, "offset", broker_ts, raw, is_obj,
    list_sort(list_filter([
      CASE WHEN k_sensor_id NOT IN ('NULL', 'VARCHAR') THEN 'sensor_id' END,
      CASE WHEN k_temperature NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'temperature' END,
      CASE WHEN k_humidity NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'humidity' END,
      CASE WHEN k_timestamp NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'timestamp' END,
      CASE WHEN k_hour_of_day NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'hour_of_day' END,
      CASE WHEN k_day_of_week NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'day_of_week' END,
      CASE WHEN k_temp_change_rate NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'temp_change_rate' END,
      CASE WHEN k_humidity_change_rate NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'humidity_change_rate' END,
      CASE WHEN k_avg_temp_last_5min NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'avg_temp_last_5min' END,
      CASE WHEN k_status_flag NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'status_flag' END,
      CASE WHEN k_location NOT IN ('NULL', 'VARCHAR') THEN 'location' END], lambda x: x IS NOT NULL)) AS wrong_list,
    CASE WHEN k_sensor_id = 'VARCHAR' THEN raw ->> '$.sensor_id' END AS sensor_id,
    CASE WHEN k_temperature IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(raw ->> '$.temperature' AS DOUBLE) END AS temperature,
    CASE WHEN k_humidity IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(raw ->> '$.humidity' AS DOUBLE) END AS humidity,
    CASE WHEN k_timestamp IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw ->> '$.timestamp' AS BIGINT) END AS ts_ms,
    CASE WHEN k_hour_of_day IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw ->> '$.hour_of_day' AS INTEGER) END AS hour_of_day,
    CASE WHEN k_day_of_week IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw ->> '$.day_of_week' AS INTEGER) END AS day_of_week,
    CASE WHEN k_temp_change_rate IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(raw ->> '$.temp_change_rate' AS DOUBLE) END AS temp_change_rate,
    CASE WHEN k_humidity_change_rate IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(raw ->> '$.humidity_change_rate' AS DOUBLE) END AS humidity_change_rate,
    CASE WHEN k_avg_temp_last_5min IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(raw ->> '$.avg_temp_last_5min' AS DOUBLE) END AS avg_temp_last_5min,
    CASE WHEN k_status_flag IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw ->> '$.status_flag' AS INTEGER) END AS status_flag,
    CASE WHEN k_location = 'VARCHAR' THEN raw ->> '$.location' END AS location,
    (k_sensor_id NOT IN ('NULL', 'VARCHAR'))
      OR (k_temperature NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (k_humidity NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (k_timestamp NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
      OR (k_hour_of_day NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
      OR (k_day_of_week NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
      OR (k_temp_change_rate NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (k_humidity_change_rate NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (k_avg_temp_last_5min NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (k_status_flag NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
      OR (k_location NOT IN ('NULL', 'VARCHAR')) AS wrong
  FROM kinds
)
SELECT concat_ws('_', sensor_id, partition, "offset") AS row_id,
       sensor_id,
       CASE WHEN ts_ms IS NOT NULL THEN make_timestamp(ts_ms * 1000) END AS ts,
       coalesce(temperature, 0.0) AS temperature,
       coalesce(humidity, 0.0) AS humidity,
       coalesce(hour_of_day, 0) AS hour_of_day,
       coalesce(day_of_week, 0) AS day_of_week,
       coalesce(temp_change_rate, 0.0) AS temp_change_rate,
       coalesce(humidity_change_rate, 0.0) AS humidity_change_rate,
       coalesce(avg_temp_last_5min, 0.0) AS avg_temp_last_5min,
       coalesce(status_flag, 0) AS status_flag,
       location, partition, "offset",
       (raw IS NULL OR NOT is_obj OR coalesce(wrong, false)) AS bad,
       broker_ts, raw,
       CASE WHEN raw IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'not_json'
            WHEN coalesce(wrong, false) THEN 'wrong_type' END AS reason,
       CASE WHEN raw IS NOT NULL AND is_obj THEN wrong_list ELSE []::VARCHAR[] END AS wrong_fields
FROM typed
