-- Temperature in 20 bins of 5 degrees over [0, 100), with open bins below and above.
WITH b AS (
  SELECT CASE WHEN temperature < 0 THEN 0 WHEN temperature >= 100 THEN 21
              ELSE CAST(floor((temperature - 0.0) / 5.0) AS INTEGER) + 1 END AS bin
  FROM {{pivot_points}} w WHERE temperature IS NOT NULL
)
SELECT CAST(bin AS INTEGER) AS bin,
       CASE WHEN bin = 0 THEN NULL WHEN bin = 21 THEN 100.0 ELSE 0.0 + (bin - 1) * 5.0 END::DOUBLE AS lower,
       CASE WHEN bin = 0 THEN 0.0 WHEN bin = 21 THEN NULL ELSE 0.0 + bin * 5.0 END::DOUBLE AS upper,
       count(*) AS count
FROM b GROUP BY bin
