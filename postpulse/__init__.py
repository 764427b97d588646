"""Hourly keyword sentiment for short social posts, on Apache Spark.

``functions``  column expressions: text cleaning, timestamps, strict JSON and CSV parsing
``operators``  DataFrame transformations shared by batch and streaming jobs
``sources``    readers and writers: topics, archive, buckets, index, models
``learning``   feature extraction, classifiers and model inspection tools
``plans``      multi-step batch jobs: training, refresh, backfill
``streaming``  long-running jobs: relay, ingest, scoring, hourly counts
``queries``    predefined queries that run the above on a directory of input tables
``llm``        an optional subpackage that prepares text corpora for language-model training
"""

__version__ = "0.1.0"
