"""Parse and render published JSON report files, held as rows of ``file_name`` and ``file_body``.

A *bucket file*, ``<report>.txt-<ts>``, is an array of ``[ts, tweet, prediction]`` triples. An
*index file*, ``<report>-index.json``, is an object that maps each ``ts`` to its entry. Any
malformed content causes the whole file to be rejected with the reason ``unreadable``. A large hour
may be split into several arrays, held as rows with the same ``file_name``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.execution import evaluate_once
from postpulse.functions.json_values import (
    as_integer,
    as_number,
    as_object,
    as_string,
    decode_members,
    decode_rows,
    encode_json_array,
    is_integer,
    is_json_null,
)
from postpulse.operators.index import ENTRY_COLUMNS, LABEL_COLUMNS, bucket_file_name
from postpulse.operators.screening import (
    accepted,
    filter_keeping_rejects,
    validate_rows,
)
from postpulse.settings import REPORT_NAME

INDEX_SUFFIX = "-index.json"
FILE_SCHEMA = "file_name string, file_body string"

_BUCKET_NAME_PATTERN = r"(?s)^(.+)\.txt-(0|[1-9][0-9]{0,9})\z"
_INDEX_NAME_PATTERN = r"(?s)^(.+)-index\.json\z"


def extract_report_name(file_name: Column) -> Column:
    """Extract the report name from a bucket or index file name; null for any other file."""
    matches = (
        F.regexp_extract(file_name, pattern, 1)
        for pattern in (_BUCKET_NAME_PATTERN, _INDEX_NAME_PATTERN)
    )
    return F.coalesce(*(F.nullif(name, F.lit("")) for name in matches))


def parse_bucket_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and validate each bucket file into a row with ``report``, ``ts`` and a ``posts`` array.

    The columns named in ``keep`` pass through.
    """
    file_name = F.col("file_name")
    triples = F.col("triples")

    def is_valid_triple(values: Column) -> Column:
        ts, tweet, prediction = (F.get(values, i) for i in range(3))
        return (
            (F.size(values) == 3)
            & is_integer(ts)
            & (is_json_null(tweet) | as_string(tweet).isNotNull())
            & (is_json_null(prediction) | as_number(prediction).isNotNull())
        )

    def to_post(values: Column) -> Column:
        return F.struct(
            as_string(F.get(values, 1)).alias("tweet"),
            as_number(F.get(values, 2)).alias("prediction"),
        )

    bucket_files = files.filter(file_name.rlike(_BUCKET_NAME_PATTERN))
    decoded = evaluate_once(bucket_files, triples=decode_rows(F.col("file_body")))
    checked = evaluate_once(decoded, readable=F.forall(triples, is_valid_triple))
    return _validate_files(checked).select(
        "file_name",
        *keep,
        extract_report_name(file_name).alias("report"),
        F.regexp_extract(file_name, _BUCKET_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("ts"),
        F.when(F.col("readable"), F.transform(triples, to_post)).alias("posts"),
        "reason",
        "raw",
    )


def bucket_posts(bucket_files: DataFrame) -> DataFrame:
    """Explode to one row per post, indexed by ``element_no``. A rejected file stays as one row."""
    exploded = bucket_files.select(
        "*", F.posexplode_outer("posts").alias("element_no", "post")
    )
    posts = filter_keeping_rejects(exploded, F.col("element_no").isNotNull())
    return posts.select("report", "ts", "element_no", "post.*", "reason", "raw")


def parse_index_files(files: DataFrame) -> DataFrame:
    """Parse and validate each index file into a row with ``report`` and an ``entries`` array.

    Entries are deduplicated by key, keeping the last occurrence.
    """
    file_name = F.col("file_name")
    members = F.col("members")

    def to_member(pair: Column, position: Column) -> Column:
        fields = as_object(pair["value"], "ts", "file", *LABEL_COLUMNS)
        return F.struct(
            pair["key"].alias("key"), position.alias("place"), fields.alias("fields")
        )

    def to_entry(member: Column) -> Column:
        fields = member["fields"]
        return F.struct(
            member["key"].alias("key"),
            as_integer(fields["ts"]).alias("ts"),
            as_string(fields["file"]).alias("file_name"),
            *(as_string(fields[label]).alias(label) for label in LABEL_COLUMNS),
        )

    def is_last_occurrence(member: Column, position: Column) -> Column:
        return ~F.get(members, position + 1)["key"].eqNullSafe(member["key"])

    def is_valid_entry(entry: Column) -> Column:
        required_strings = F.concat(
            *(entry[field] for field in ("file_name", *LABEL_COLUMNS))
        )
        return (
            entry["key"] == entry["ts"].cast("string")
        ) & required_strings.isNotNull()

    pairs = decode_members(F.col("file_body"))
    decoded = evaluate_once(
        files.filter(file_name.rlike(_INDEX_NAME_PATTERN)),
        members=F.sort_array(F.transform(pairs, to_member)),
    )
    entries = F.transform(F.filter(members, is_last_occurrence), to_entry)
    deduplicated = evaluate_once(decoded, entries=entries)
    checked = evaluate_once(deduplicated, readable=F.forall("entries", is_valid_entry))
    return _validate_files(checked).select(
        "file_name",
        extract_report_name(file_name).alias("report"),
        F.when(F.col("readable"), F.col("entries")).alias("entries"),
        "reason",
        "raw",
    )


def explode_index_entries(index_files: DataFrame) -> DataFrame:
    """Explode accepted index files to one row per entry."""
    return index_files.select("report", F.inline("entries")).select(
        "report", *ENTRY_COLUMNS
    )


def get_readable_index_entries(files: DataFrame) -> DataFrame:
    """Return the entries of all readable index files."""
    return explode_index_entries(accepted(parse_index_files(files)))


def render_bucket_files(
    scored_posts: DataFrame, report: str = REPORT_NAME
) -> DataFrame:
    """Serialize scored posts with a ``ts`` to bucket files.

    A large hour produces several rows with the same file name. ``collect_list`` would build a whole
    hour as one row in a single task. Instead, a rebalance hint splits skewed hours across tasks,
    and each array holds at most one Arrow batch of triples.
    """

    def concat_triples_by_hour(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hours, offsets = np.unique(batch["ts"].to_numpy(), return_index=True)
            groups = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), batch["triple"]
            )
            yield pa.record_batch({"ts": hours, "triples": pc.binary_join(groups, ",")})

    triple = encode_json_array(F.col("ts"), F.col("tweet"), F.col("prediction"))
    return (
        scored_posts.select("ts", "tweet", "prediction")
        .hint("rebalance", "ts")
        .sortWithinPartitions("ts")
        .select("ts", triple.alias("triple"))
        .mapInArrow(concat_triples_by_hour, "ts bigint, triples string")
        .select(
            bucket_file_name(report, F.col("ts")).alias("file_name"),
            F.concat(F.lit("["), "triples", F.lit("]")).alias("file_body"),
        )
    )


def parse_exported_triples(files: DataFrame) -> DataFrame:
    """Parse the output of ``render_bucket_files`` back into rows.

    The pipeline writes these files itself, so malformed content fails the job.
    """
    triples = F.from_json("file_body", "array<array<string>>", {"mode": "FAILFAST"})
    triple = F.col("triple")
    return files.select("file_name", F.explode(triples).alias("triple")).select(
        "file_name",
        triple[0].cast("bigint").alias("ts"),
        triple[1].alias("tweet"),
        triple[2].cast("double").alias("prediction"),
    )


def render_index_files(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Serialize entries to one index file per ``report``; a report with no entries gets ``{}``.

    The format requires a single JSON object per index. Its size grows with the time span rather
    than post volume: under 2 MB for a year of hourly entries.
    """
    entry = F.struct("ts", F.col("file_name").alias("file"), *LABEL_COLUMNS)
    sorted_entries = F.sort_array(
        F.collect_list(F.when(F.col("ts").isNotNull(), entry))
    )
    map_entries = F.transform(
        sorted_entries, lambda x: F.struct(x["ts"].cast("string"), x)
    )
    return (
        entries.unionByName(reports, allowMissingColumns=True)
        .groupBy(F.concat("report", F.lit(INDEX_SUFFIX)).alias("file_name"))
        .agg(F.to_json(F.map_from_entries(map_entries)).alias("file_body"))
    )


def _validate_files(files: DataFrame) -> DataFrame:
    return validate_rows(
        files, "file_body", F.when(~F.col("readable").eqNullSafe(True), "unreadable")
    )
