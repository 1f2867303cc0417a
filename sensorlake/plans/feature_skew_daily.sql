-- Daily readings whose recomputed feature is more than 0.015 from the one the producer sent, and their sensors.
WITH r AS (
  SELECT CAST(c.ts AS DATE) AS date, c.sensor_id, unnest([
    {'feature': 'hour_of_day', 'd': abs(c.hour_of_day - s.hour_of_day)::DOUBLE},
    {'feature': 'day_of_week', 'd': abs(c.day_of_week - s.day_of_week)::DOUBLE},
    {'feature': 'temp_change_rate', 'd': abs(c.temp_change_rate - s.temp_change_rate)},
    {'feature': 'humidity_change_rate', 'd': abs(c.humidity_change_rate - s.humidity_change_rate)},
    {'feature': 'avg_temp_last_5min', 'd': abs(c.avg_temp_last_5min - s.avg_temp_last_5min)},
    {'feature': 'status_flag', 'd': abs(c.status_flag - s.status_flag)::DOUBLE}]) AS f
  FROM {{compute_features}} c JOIN {{parsed_messages}} s ON c.row_id = s.row_id AND NOT s.bad
)
SELECT date, f.feature AS feature, count(*) AS readings, count(*) FILTER (WHERE f.d > 0.015) AS differing,
       count(*) FILTER (WHERE f.d > 0.015) / count(*)::DOUBLE AS share,
       count(DISTINCT sensor_id) FILTER (WHERE f.d > 0.015) AS sensors
FROM r GROUP BY date, f.feature
