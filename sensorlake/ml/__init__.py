"""MLlib pipelines for device status, temperature anomalies and humidity."""
