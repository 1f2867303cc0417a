-- Distinct log records parsed into typed readings, bad ones flagged.
SELECT row_id, sensor_id, ts, temperature, humidity, hour_of_day, day_of_week, temp_change_rate,
       humidity_change_rate, avg_temp_last_5min, status_flag, location, partition, "offset", bad
FROM {{parsed_messages}}
