"""Predefined queries over a folder of input tables.

Every public function in the ``AREAS`` modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that write data use a new work folder and return the data read back from it. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use to compute expected results.
"""

AREAS = (
    "archive",
    "buckets",
    "evaluation",
    "examples",
    "feed",
    "models",
    "published",
    "refreshes",
    "reports",
    "scoring",
    "streams",
    "text",
)
