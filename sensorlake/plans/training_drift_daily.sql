-- Kolmogorov-Smirnov distance between each day's readings and the training data, per feature.
WITH live AS (
  UNPIVOT (SELECT CAST(ts AS DATE) AS date, temperature, humidity, temp_change_rate, humidity_change_rate,
                  avg_temp_last_5min FROM {{parsed_messages}} WHERE NOT bad AND ts IS NOT NULL)
  ON temperature, humidity, temp_change_rate, humidity_change_rate, avg_temp_last_5min INTO NAME feature VALUE x
), trained AS (
  SELECT feature, x FROM (
    UNPIVOT (SELECT temperature, humidity, temp_change_rate, humidity_change_rate, avg_temp_last_5min
             FROM training_readings)
    ON temperature, humidity, temp_change_rate, humidity_change_rate, avg_temp_last_5min INTO NAME feature VALUE x)
  WHERE NOT isnan(x)
), merged AS (
  SELECT date, feature, x, 1 AS l, 0 AS t FROM live
  UNION ALL
  SELECT d.date, feature, x, 0, 1 FROM trained JOIN (SELECT DISTINCT date, feature FROM live) d USING (feature)
), shares AS (
  SELECT *, sum(l) OVER (PARTITION BY date, feature ORDER BY x) / sum(l) OVER (PARTITION BY date, feature) AS a,
         sum(t) OVER (PARTITION BY date, feature ORDER BY x)
           / nullif(sum(t) OVER (PARTITION BY date, feature), 0) AS b,
         min(CASE WHEN t = 1 THEN x END) OVER (PARTITION BY date, feature) AS least,
         max(CASE WHEN t = 1 THEN x END) OVER (PARTITION BY date, feature) AS most
  FROM merged
)
SELECT date, feature, CAST(sum(l) AS BIGINT) AS readings, max(abs(a - b)) AS distance,
       CAST(sum(CASE WHEN least IS NOT NULL THEN l * CAST(x < least OR x > most AS INTEGER) END) AS BIGINT) AS outside
FROM shares GROUP BY date, feature
