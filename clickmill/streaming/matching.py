"""Join streaming purchases to the preceding clicks within a lookback window.

Either side can arrive arbitrarily late, so a stream-stream join could never evict its state.
Instead, clicks and purchases are logged by date, and each batch is joined only to interactions with the same
(user, product) keys on the same or adjacent dates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.events import all_not_null, is_interaction, is_event_type
from clickmill.functions.times import to_micros
from clickmill.operators.skew import salted_lookup_join, salted_many_to_many_join
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import BATCH, BatchLog, get_partition_dates
from clickmill.streaming.screening import Batch, StreamJob

LOOKBACK = timedelta(minutes=30)

_COLUMNS = ("event_id", "user_id", "event_type", "product_id", "purchase_value")
_JOIN_KEYS = ("user_id", "product_id", "slot", "is_new")


def pair_log(output_dir: str) -> BatchLog:
    """Return the table that ``CLICK_PURCHASE_PAIRS`` appends to, partitioned by purchase ``date``."""
    ddl = """purchase_event_id string, click_event_id string, user_id string, product_id string,
        purchase_ts timestamp, click_ts timestamp, purchase_value double, date date"""
    return BatchLog(f"{output_dir}/click_purchase_pairs", StructType.fromDDL(ddl))


def _find_new_pairs(interactions: DataFrame, batch_id: int) -> DataFrame:
    """Return the click-purchase pairs with at least one event in this batch.

    Events are bucketed into time slots as long as the lookback, so a purchase joins only its own slot and the previous
    one. Purchases from earlier batches join only new clicks, since their other pairs have already been written.
    """
    bucketed_df = interactions.withColumns(
        {
            "slot": F.floor(F.unix_seconds("event_ts") / LOOKBACK.total_seconds()),
            "is_new": F.col(BATCH) == batch_id,
        }
    )
    clicks = bucketed_df.where(is_event_type("click")).selectExpr(
        *_JOIN_KEYS, "event_id AS click_event_id", "event_ts AS click_ts"
    )
    purchases = (
        bucketed_df.where(is_event_type("purchase"))
        .withColumn("slot", F.expr("explode(array(slot - 1, slot))"))
        .withColumn(
            "is_new", F.expr("explode(if(is_new, array(true, false), array(true)))")
        )
        .withColumnsRenamed(
            {"event_id": "purchase_event_id", "event_ts": "purchase_ts"}
        )
    )
    delay_micros = F.unix_micros("purchase_ts") - F.unix_micros("click_ts")
    return salted_many_to_many_join(clicks, purchases, _JOIN_KEYS).where(
        delay_micros.between(0, to_micros(LOOKBACK))
    )


def _append_pairs(batch: Batch) -> None:
    interactions = batch.events().where(is_interaction() & all_not_null("user_id"))
    log = batch.remember(
        "interactions", interactions.select(*_COLUMNS, "event_ts", "date")
    )
    batch_df = log.read_batch(batch.spark, batch.number)
    dates = get_partition_dates(
        batch_df.selectExpr("explode(array(date - 1, date, date + 1)) AS date")
    )
    batch_keys = materialize(batch_df.select("user_id", "product_id").distinct())
    candidates = materialize(
        salted_lookup_join(
            log.read(batch.spark, dates), batch_keys, batch_keys.columns, "semi"
        )
    )
    pair_log(batch.output_dir).put(
        _find_new_pairs(candidates, batch.number), batch.number
    )


CLICK_PURCHASE_PAIRS = StreamJob("click_purchase_pairs", _COLUMNS, _append_pairs)
