"""Models trained on sensor readings, which Spark first aggregates by hour or month."""
