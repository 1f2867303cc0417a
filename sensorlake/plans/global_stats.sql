-- Count, mean and sample standard deviation of temperature over the training table.
SELECT count(temperature) AS n, avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature
FROM training_readings
