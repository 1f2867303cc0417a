-- The points folder after streaming the whole log: exactly the stored points of the good readings.
SELECT * FROM {{write_points}} p
