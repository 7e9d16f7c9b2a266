"""Schema and allowed values of the event log."""

# Required fields of every raw event. The payload is a JSON string.
FIELD_TYPES = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "event_category": "string",
    "event_timestamp": "string",
    "session_id": "string",
    "country_code": "string",
    "device_type": "string",
    "is_bot": "boolean",
    "payload": "string",
}
EVENT_FIELDS = tuple(FIELD_TYPES)
EVENT_DDL = ", ".join(f"{name} {data_type}" for name, data_type in FIELD_TYPES.items())

# A log stored as a table also records each row's ingestion order and source date partition.
PROVENANCE_DDL = "ingest_seq bigint, source_date date"
LOG_DDL = f"{PROVENANCE_DDL}, {EVENT_DDL}"

# Allowed values, compared exactly.
EVENT_TYPES = ("page_view", "click", "signup", "purchase")
DEVICE_TYPES = ("mobile", "web", "tablet")

# Defaults for nulls in the descriptive fields of a valid event.
FIELD_DEFAULTS = {"country_code": "UNKNOWN", "event_category": "unknown"}

# Maps each column extracted from the payload to its JSON key.
PAYLOAD_COLUMNS = {
    "page": "page",
    "referrer": "referrer",
    "product_id": "product_id",
    "purchase_value": "value",
}

# Outcomes of the data quality rules, in evaluation order.
MALFORMED_TIMESTAMP = "malformed_timestamp"
DUPLICATE_EVENT_ID = "duplicate_event_id"
BOT_TRAFFIC = "bot_traffic"
INVALID_EVENT_TYPE = "invalid_event_type"
INVALID_DEVICE_TYPE = "invalid_device_type"
NULL_DEVICE_TYPE = "null_device_type_dropped"
KEPT = "kept"

CONTENT_RULES = (BOT_TRAFFIC, INVALID_EVENT_TYPE, INVALID_DEVICE_TYPE, NULL_DEVICE_TYPE)
DROP_RULES = (MALFORMED_TIMESTAMP, DUPLICATE_EVENT_ID, *CONTENT_RULES)

# Columns of a valid event that don't depend on other events.
FLAT_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "event_category",
    "event_ts",
    "date",
    "hour",
    "session_id",
    "country_code",
    "device_type",
    "page",
    "referrer",
    "product_id",
    "purchase_value",
)

# Columns that can change when another event arrives for the same session or user.
CONTEXT_COLUMNS = (
    "session_duration_minutes",
    "session_duration_bucket",
    "event_sequence_number",
)
