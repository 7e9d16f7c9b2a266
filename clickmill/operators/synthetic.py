"""Synthetic event generation and defect injection, for load tests and for exercising the quality rules.

Every value is a function of the seed and the row's ``ingest_seq``, so no shuffle is needed and the output
does not depend on the number of executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.draws import KeyedRandom
from clickmill.functions.events import is_event_type
from clickmill.operators.sampling import exact_sample_condition
from clickmill.schema import EVENT_FIELDS

# Traffic distribution of the synthetic online store.
EVENT_TYPE_WEIGHTS = {
    "page_view": 0.58,
    "click": 0.27,
    "signup": 0.10,
    "purchase": 0.05,
}
DEVICE_WEIGHTS = {"mobile": 0.57, "web": 0.38, "tablet": 0.05}
COUNTRY_WEIGHTS = {
    "US": 0.30,
    "IN": 0.18,
    "GB": 0.10,
    "DE": 0.09,
    "CA": 0.08,
    "AU": 0.06,
    "BR": 0.06,
    "SG": 0.05,
    "FR": 0.04,
    "JP": 0.04,
}
PAGES = ("/", "/pricing", "/products", "/cart", "/checkout", "/docs", "/account")
REFERRERS = ("search", "email", "ad", "direct", "social")
PRODUCT_COUNT = 500
USERS_PER_EVENT = 0.13
SESSIONS_PER_EVENT = 0.36
BOT_SHARE = 0.045

# Order value is this minimum plus a gamma variate with shape 2 and this scale.
MIN_ORDER_VALUE = 8.0
ORDER_VALUE_SCALE = 45.0

# Fields and values used for defect injection.
NULLABLE_FIELDS = ("country_code", "device_type", "event_category")
BAD_TIMESTAMPS = ("bad_timestamp", "2026-99-99T99:99:99Z", "not-a-date")

LOG_COLUMNS = ("ingest_seq", "source_date", *EVENT_FIELDS)


def synthetic_payload(draws: KeyedRandom = KeyedRandom()) -> Column:
    """Build a JSON payload for the row's ``event_type``. Clicks include a product id; purchases also add a value."""
    product_id = F.format_string("sku_%04d", draws.below("product", PRODUCT_COUNT) + 1)
    # A gamma variate with shape 2 is the sum of two exponential variates.
    order_value = MIN_ORDER_VALUE - ORDER_VALUE_SCALE * F.log(
        draws.uniform("value 1") * draws.uniform("value 2")
    )
    payload = F.struct(
        draws.choice("page", PAGES).alias("page"),
        draws.choice("referrer", REFERRERS).alias("referrer"),
        F.when(is_event_type("click", "purchase"), product_id).alias("product_id"),
        F.when(is_event_type("purchase"), F.round(order_value, 2)).alias("value"),
    )
    return F.to_json(payload, {"ignoreNullFields": "true"})


def _uuid(draws: KeyedRandom) -> Column:
    hex_digits = F.format_string("%016x%016x", draws.bits("id 1"), draws.bits("id 2"))
    return F.regexp_replace(
        hex_digits, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"$1-$2-4$3-8$4-$5"
    )


def generate_events(
    base_df: DataFrame, draws: KeyedRandom = KeyedRandom()
) -> DataFrame:
    """Generate a well-formed event for each ``ingest_seq`` in ``base_df``, at a random second of its ``source_date``.

    User and session cardinality scales with the row count.
    """
    row_count = base_df.count()
    num_users, num_sessions = (
        max(1, round(row_count * ratio))
        for ratio in (USERS_PER_EVENT, SESSIONS_PER_EVENT)
    )
    time_parts = [
        draws.below(unit, limit)
        for unit, limit in (("hour", 24), ("minute", 60), ("second", 60))
    ]
    fields = {
        "event_id": _uuid(draws),
        "user_id": F.format_string("user_%06d", draws.below("user", num_users) + 1),
        "event_category": F.when(is_event_type("purchase"), "transactional").otherwise(
            "engagement"
        ),
        "event_timestamp": F.format_string(
            "%sT%02d:%02d:%02dZ", F.col("source_date").cast("string"), *time_parts
        ),
        "session_id": F.format_string(
            "sess_%06d", draws.below("session", num_sessions) + 1
        ),
        "country_code": draws.weighted("country", COUNTRY_WEIGHTS),
        "device_type": draws.weighted("device", DEVICE_WEIGHTS),
        "is_bot": draws.uniform("bot") < BOT_SHARE,
        "payload": synthetic_payload(draws),
    }
    events = base_df.select(
        "ingest_seq",
        "source_date",
        draws.weighted("type", EVENT_TYPE_WEIGHTS).alias("event_type"),
    )
    return events.withColumns(fields).select(*LOG_COLUMNS)


def inject_nulls(
    raw_df: DataFrame, fraction: float = 0.03, draws: KeyedRandom = KeyedRandom()
) -> DataFrame:
    """Set one of ``NULLABLE_FIELDS`` to null in an exact ``fraction`` of rows, recording it in ``nulled_field``."""
    nulled_field = F.when(
        exact_sample_condition(raw_df, fraction, draws, "null rows"),
        draws.choice("null field", NULLABLE_FIELDS),
    )
    return raw_df.withColumn("nulled_field", nulled_field).withColumns(
        {
            name: F.when(~F.col("nulled_field").eqNullSafe(name), F.col(name))
            for name in NULLABLE_FIELDS
        }
    )


def inject_bad_timestamps(
    raw_df: DataFrame, fraction: float = 0.01, draws: KeyedRandom = KeyedRandom()
) -> DataFrame:
    """Corrupt the timestamp in an exact ``fraction`` of rows, adding ``injected`` and ``original_timestamp``."""
    is_sampled = exact_sample_condition(raw_df, fraction, draws, "timestamp rows")
    original_ts = F.col("event_timestamp")
    corrupted_ts = F.when(
        is_sampled, draws.choice("timestamp text", BAD_TIMESTAMPS)
    ).otherwise(original_ts)
    return raw_df.withColumns(
        {
            "original_timestamp": original_ts,
            "event_timestamp": corrupted_ts,
            "injected": is_sampled,
        }
    )


def inject_duplicates(
    raw_df: DataFrame, fraction: float = 0.02, draws: KeyedRandom = KeyedRandom()
) -> DataFrame:
    """Append duplicates of an exact ``fraction`` of rows.

    Duplicates get an ``ingest_seq`` after all original rows; ``original_seq`` references the source row.
    """
    ingest_seq = F.col("ingest_seq")
    offset = raw_df.agg(F.max(ingest_seq) - F.min(ingest_seq) + 1).first()[0] or 0
    originals = raw_df.withColumn("original_seq", ingest_seq)
    duplicates = originals.where(
        exact_sample_condition(raw_df, fraction, draws, "copied rows")
    ).withColumn("ingest_seq", ingest_seq + offset)
    return originals.unionByName(duplicates)


def inject_defects(raw_df: DataFrame, draws: KeyedRandom = KeyedRandom()) -> DataFrame:
    """Inject nulls and malformed timestamps, then append duplicates, which inherit those defects."""
    corrupted_df = inject_bad_timestamps(inject_nulls(raw_df, draws=draws), draws=draws)
    return inject_duplicates(corrupted_df, draws=draws).select(*raw_df.columns)
