-- The training table itself: the CSV round trip must give back the same multiset of rows.
SELECT temperature, humidity, hour_of_day, day_of_week, temp_change_rate, humidity_change_rate,
       avg_temp_last_5min, status_flag
FROM training_readings
