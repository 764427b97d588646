"""Default settings for the standard deployment. Every job accepts them as parameters."""

from datetime import timedelta

# The term that marks a post as on topic, and the keywords tracked by the report.
TOPIC = "vorquil"
KEYWORDS = ("maga", "dictator", "impeach", "drain", "swamp", "yelmox")

# Prefix for published file names.
REPORT_NAME = "tweet_sentiments"

BATCH_INTERVAL = timedelta(seconds=60)
REFRESH_PERIOD = timedelta(minutes=10)

# An hourly bucket accepts late posts for this long after its start, and is then finalized.
LOOK_BACK = timedelta(hours=3)

SEED = 1291
TRAIN_SHARE = 0.6

# How far one topic partition may lag behind the others before its posts are dropped.
MAX_OUT_OF_ORDERNESS = timedelta(minutes=15)
