"""Models trained on recorded runs. Each is fitted on Spark, saved, and loaded for scoring."""
