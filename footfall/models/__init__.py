"""Models trained on clickstream data. Training data is aggregated in Spark before fitting."""
