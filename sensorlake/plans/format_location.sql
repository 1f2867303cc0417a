-- 'lat, lon' text with four decimals of every wide reading, null when a coordinate is missing.
SELECT sensor_id, time,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN printf('%.4f, %.4f', latitude, longitude) END AS location
FROM {{pivot_points}} w
