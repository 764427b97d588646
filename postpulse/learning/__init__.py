"""Feature extraction, classifiers and model inspection tools built on ``pyspark.ml``."""
