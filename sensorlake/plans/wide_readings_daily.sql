-- Wide readings with the UTC date of each reading.
SELECT *, CAST(time AS DATE) AS date FROM {{pivot_points}} w
