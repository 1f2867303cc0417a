"""Sensor-telemetry analytics on Spark.

The package turns a Kafka-style log of JSON sensor readings and a long
time-series point store into typed readings, producer features, model scores
and time-series reports, using DataFrame and Structured Streaming operators.

Layout:
  functions/  column expressions (time buckets, locations, rounding, scores)
  sources/    readers and writers: message log, point store, training CSV,
              keyed document tables
  operators/  DataFrame -> DataFrame building blocks (ingest, pivot, features,
              time series, labels, monitoring, log quality)
  ml/         MLlib pipelines for status, anomaly and humidity models
  streaming/  Structured Streaming jobs (scoring, upserts, alerts, windows)
  plans/      ready-to-run jobs over a data folder, one per report or job
  __main__    command-line runner: python -m sensorlake <job> <data_dir>
"""

__version__ = "0.1.0"
