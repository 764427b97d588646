"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and bind it for reuse in ``body``.

    Spark otherwise re-evaluates an expression at each reference, and per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split on whitespace and drop empty tokens. Literal replacements are faster than a regex."""
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def array_sum(integers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(integers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def count_characters(text: Column, ascii_characters: str) -> Column:
    """Count the total occurrences of the given ASCII characters in ``text``."""
    remaining = text
    for character in ascii_characters:
        remaining = F.replace(remaining, F.lit(character))
    return F.octet_length(text) - F.octet_length(remaining)
