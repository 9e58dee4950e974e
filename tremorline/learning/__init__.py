"""Models trained on the catalog. Each is fitted with Spark, saved, and reloaded for inference."""
