-- The status model's seven features of each complete training row, with the count of incomplete rows.
SELECT [temperature, humidity, CAST(hour_of_day AS DOUBLE), CAST(day_of_week AS DOUBLE), temp_change_rate,
        humidity_change_rate, avg_temp_last_5min] AS features,
       status_flag,
       (SELECT count(*) FROM training_readings
        WHERE temperature IS NULL OR humidity IS NULL OR hour_of_day IS NULL OR day_of_week IS NULL
           OR temp_change_rate IS NULL OR humidity_change_rate IS NULL OR avg_temp_last_5min IS NULL) AS rejected
FROM training_readings
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL
  AND temp_change_rate IS NOT NULL AND humidity_change_rate IS NOT NULL AND avg_temp_last_5min IS NOT NULL
