-- Per sensor and UTC day: readings, first and last reading, longest silence ending that day.
WITH w AS (
  SELECT sensor_id, time, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS prev FROM {{pivot_points}} p
)
SELECT sensor_id, CAST(time AS DATE) AS date, count(*) AS readings, min(time) AS first_reading,
       max(time) AS last_reading, max((epoch_us(time) - epoch_us(prev)) / 1e6) AS max_gap_seconds
FROM w GROUP BY 1, 2
