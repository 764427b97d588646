"""End-to-end pipeline from the raw feed and a training corpus to the hourly report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postpulse.execution import run_concurrently
from postpulse.learning.corpus import Corpus
from postpulse.operators.keywords import count_keywords, total_posts
from postpulse.operators.messages import decode_posts, is_on_topic
from postpulse.operators.posts import has_keyword
from postpulse.operators.screening import filter_keeping_rejects
from postpulse.plans.refresh import publish_posts
from postpulse.plans.training import TrainingJob
from postpulse.settings import KEYWORDS, TOPIC
from postpulse.sources import folders
from postpulse.sources.archive import Archive
from postpulse.sources.report_store import ReportStore


def build_report_from_feed(
    feed: DataFrame,
    corpus: Corpus,
    output_folder: str,
    topic: str = TOPIC,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Train a new model and count the topic's positive and negative posts per hour and keyword.

    ``output_folder`` must be new. Each stage writes to a subfolder that the regular jobs can resume
    from: ``examples``, ``model``, ``archive`` and ``report``.
    """
    spark = feed.sparkSession
    model_folder = folders.join(output_folder, "model")
    training = TrainingJob(folders.join(output_folder, "examples"), model_folder)
    archive = Archive(folders.join(output_folder, "archive"))
    store = ReportStore(folders.join(output_folder, "report"))

    topic_posts = filter_keeping_rejects(
        decode_posts(feed.select("payload")), is_on_topic(topic)
    )
    run_concurrently(
        spark,
        lambda: training.fit(corpus),
        lambda: archive.add(topic_posts, batch="feed"),
    )
    archive.report(spark)
    publish_posts(
        archive.read(spark).filter(has_keyword(keywords)), model_folder, store
    )
    counts = count_keywords(store.buckets.read(spark), ["ts"], keywords)
    return counts.select(
        "ts", "keyword", total_posts().alias("posts"), "positive", "negative"
    )
