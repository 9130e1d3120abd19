"""Models trained on log data. Spark reduces the data first to keep fitting cheap."""
