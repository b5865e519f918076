"""Names and limits shared with external systems."""

# Day and hour boundaries use this time zone, never the Spark session time zone.
ZONE = "+08:00"

# Topics, consumer groups and the micro-batch interval.
STARTUP_TOPIC = "STARTUP"
EVENT_TOPIC = "EVENT"
DEFAULT_GROUP = "consumer_group"
DAU_GROUP = "DAU_GROUP"
BATCH_SECONDS = 5

# Key prefix and TTL for the daily device sets, and key prefix for the saved offsets.
SEEN_SET_PREFIX = "dau:"
SEEN_SET_SECONDS = 24 * 3600
OFFSET_KEY_PREFIX = "offset:"

# Index names and page size of the document store.
DAU_INDEX_PREFIX = "dau_info_"
MOVIE_INDEX = "movie_index"
PAGE_SIZE = 20
