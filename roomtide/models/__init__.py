"""Feature encoding, model fitting and model validation with Spark ML."""
