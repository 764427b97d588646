"""Map predictions to sentiment: 0 is negative, any other number is positive, null is neither."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_positive(prediction: Column) -> Column:
    """Return true for a positive prediction, false for a negative one, and null for null."""
    return prediction != 0


def sentiment_label(prediction: Column) -> Column:
    """Return the display label for a prediction: ``Positive`` or ``Negative``."""
    positive = is_positive(prediction)
    return F.when(positive, "Positive").when(~positive, "Negative")
