"""Defaults of the feed: bucket layout, window sizes and lateness."""

from __future__ import annotations

#: Bucket and data folder that hold the uploaded readings.
BUCKET = "vitals-landing-demo"
DATA_FOLDER = "data"

#: Number of announcer shards; shard numbers run from 0 to N_SHARDS - 1.
N_SHARDS = 32

#: A file is fresh when its epoch lies in [minute, minute + FRESH_SECONDS].
FRESH_SECONDS = 180

#: Window sizes in seconds.
STEPS_FEED_SECONDS = 600
ADVICE_SECONDS = 300
GLUCOSE_WINDOW_SECONDS = 900
GLUCOSE_SLIDE_SECONDS = 300

#: Number of random buckets the readings are spread over by ``rebalance``.
REBALANCE_BUCKETS = 1000

#: Readings further ahead of their file epoch than this are clock outliers.
CLOCK_OUTLIER_SECONDS = 3600

#: The largest distance from 1970, in seconds, that a timestamp can hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854.775
