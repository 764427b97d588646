"""Helpers that tune how Spark executes a plan without changing its result."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_CONCURRENT_STEPS = 9
_MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference, so a
    filter on three JSON fields would parse each string four times. The optimizer does not push
    these filters through a generator, and a single-row generator adds negligible overhead.
    """
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    passthrough_cols = [quoted(name) for name in rows.drop(*columns).columns]
    return rows.select(*passthrough_cols, F.inline(F.array(computed_struct)))


def quoted(name: str) -> str:
    """Quote a column name so it resolves literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def collect_values(rows: DataFrame, limit: int, description: str) -> list[Any]:
    """Collect a single-column DataFrame to the driver, raising if it exceeds ``limit`` rows."""
    values = rows.limit(limit + 1).toArrow().column(0).to_pylist()
    if len(values) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return values


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_by_row_count(rows: DataFrame, rows_per_partition: int) -> DataFrame:
    """Repartition a stored table evenly if any partition exceeds ``rows_per_partition`` rows.

    Spark sizes scan partitions by bytes on disk, a poor estimate for rows that expand downstream.
    """
    counts_df = rows.groupBy(F.spark_partition_id()).count()
    num_partitions, total_rows, max_rows = counts_df.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    if num_partitions == 0 or max_rows <= rows_per_partition:
        return rows
    return rows.repartition(
        max(num_partitions, math.ceil(total_rows / rows_per_partition))
    )


def preserve_write_parallelism(rows: DataFrame) -> DataFrame:
    """Lower AQE's minimum partition size, unless already set, so small shuffles use all cores.

    Otherwise AQE would coalesce the shuffle into one task that writes every file sequentially.
    """
    is_configured = rows.sparkSession.conf.get(_MIN_PARTITION_SIZE, None) is not None
    return (
        rows
        if is_configured
        else with_session_options(rows, {_MIN_PARTITION_SIZE: "4k"})
    )


def with_session_options(rows: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a new session with SQL config overrides.

    The caller's session config is left unchanged because other threads may be using it.
    """
    spark = rows.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(options)).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    rows.select("*").createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
