"""Import and query archived posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import utc_date
from postpulse.operators.keywords import count_keyword_mismatches
from postpulse.operators.messages import decode_posts
from postpulse.operators.posts import (
    POST_COLUMNS,
    decode_archive_lines,
    has_keyword,
    is_due,
    query_posts,
)
from postpulse.operators.timeline import (
    audit_lateness,
    count_by_local_hour,
    with_bucket,
)
from postpulse.queries.inputs import AS_OF, load_archived_posts
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.tables import read_table
from postpulse.sources.text_files import read_archive_lines

# One time zone with daylight saving time and one with a half-hour UTC offset.
ZONES = ("America/Chicago", "Asia/Kolkata")

# Search terms with characters that would break string-interpolated SQL or a LIKE pattern.
SEARCH_TERMS = ("vorquil's", "100%", "a_b")

DAILY_MENTIONS = """
    SELECT needle,
           date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))) AS post_date,
           count(*) AS posts
    FROM tweets LATERAL VIEW explode(:needles) AS needle
    WHERE contains(lower(tweet), needle)
    GROUP BY ALL
"""


def import_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage archive lines partitioned by batch date, then import them partitioned by post date."""
    folder = folders.make_work_folder(spark, "import")
    staging_folder = folders.join(folder, "batches")
    lines = read_table(spark, data_dir, "archive_lines")
    by_batch = lines.select(
        utc_date(F.col("batch_at")).alias("batch_date"), "json_line"
    )
    by_batch.write.partitionBy("batch_date").text(staging_folder)

    archive = Archive(folders.join(folder, "archive"))
    archive.add(
        decode_archive_lines(read_archive_lines(spark, staging_folder)), batch="import"
    )
    archive.report(spark, batch="import")
    return archive.read(spark).select("post_date", "created_at", "tweet", "sentence")


def append_batches_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append legacy archive lines, then topic posts, to an empty archive and read it back."""
    archive = Archive(folders.make_work_folder(spark, "archive"))
    lines = read_table(spark, data_dir, "archive_lines", spread=True)
    records = read_table(spark, data_dir, "topic_records", spread=True)
    archive.add(decode_archive_lines(lines.select("json_line")), batch="old-archive")
    archive.add(decode_posts(records.select("payload")), batch="topic")
    return archive.read(spark).select(*POST_COLUMNS)


def query_archive_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of ``SEARCH_TERMS`` with a parameterized SQL query on ``tweets``."""
    return query_posts(
        load_archived_posts(spark, data_dir),
        DAILY_MENTIONS,
        {"needles": list(SEARCH_TERMS)},
    )


def select_recent_keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that a refresh needs to score."""
    due_posts = load_archived_posts(spark, data_dir).filter(is_due(AS_OF))
    return with_bucket(due_posts).select("line_id", "ts", "tweet", "sentence")


def local_hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived posts per local hour for each time zone in ``ZONES``."""
    return count_by_local_hour(load_archived_posts(spark, data_dir), ZONES)


def keyword_match_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per keyword between filtering on cleaned text and counting on raw text."""
    return count_keyword_mismatches(load_archived_posts(spark, data_dir))


def audit_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, the keyword posts the refresh published and those that arrived too late."""
    return audit_lateness(
        load_archived_posts(spark, data_dir).filter(has_keyword()), F.col("batch_at")
    )
