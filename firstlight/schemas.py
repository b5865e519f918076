"""Input table schemas and column groups shared across jobs."""

APP_LOGS_SCHEMA = "log_id bigint, received_at timestamp, sender_id bigint, body string"
TOPIC_RECORDS_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, appended_at timestamp, "
    "record_key string, record_value string"
)
OFFSET_LEDGER_SCHEMA = (
    "topic string, group_id string, partition_id bigint, batch_id bigint, "
    "from_offset bigint, until_offset bigint, saved_at timestamp"
)
SEEN_DEVICES_SCHEMA = "dt string, mid string"
DAU_RECORD_SCHEMA = (
    "mid string, uid string, ar string, ch string, vc string, "
    "dt string, hr string, mi string, ts bigint"
)
DAU_INDEX_SCHEMA = f"index_date string, {DAU_RECORD_SCHEMA}"
MOVIES_SCHEMA = (
    "doc_id string, movie_id bigint, movie_name string, score double, "
    "actor_list array<struct<actor_id: bigint, actor_name: string>>"
)
DOC_WRITES_SCHEMA = (
    "write_id bigint, bulk_id bigint, sent_at timestamp, index_name string, "
    "doc_id string, doc string"
)
SEARCH_REQUESTS_SCHEMA = (
    "request_id bigint, match_text string, match_id bigint, actor_name string, "
    "page_from int, page_size int"
)
DEVICE_REVIEWS_SCHEMA = (
    "review_id bigint, mid string, reviewed_at timestamp, verdict string"
)

TABLE_SCHEMAS = {
    "app_logs": APP_LOGS_SCHEMA,
    "edge_logs": APP_LOGS_SCHEMA,
    "device_reviews": DEVICE_REVIEWS_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "offset_ledger": OFFSET_LEDGER_SCHEMA,
    "seen_devices": SEEN_DEVICES_SCHEMA,
    "dau_index": DAU_INDEX_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "doc_writes": DOC_WRITES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
}

# Fields of a log line's "common" object: device, account, area, install channel, app version.
COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc")
DAU_COLUMNS = (*COMMON_FIELDS, "dt", "hr", "mi", "ts")
DEVICE_DAY_KEY = ("dt", "mid")

# A record's position in its topic, and the sort key that defines a total arrival order.
POSITION_COLUMNS = ("partition_id", "record_offset")
ARRIVAL_ORDER = ("appended_at", *POSITION_COLUMNS)
ARRIVAL_SCHEMA = "appended_at timestamp, partition_id bigint, record_offset bigint"
