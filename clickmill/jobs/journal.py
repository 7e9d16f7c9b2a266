"""Persistent state for applying incremental deliveries to published tables.

The journal stores the first occurrence of every event ID, including dropped events, which still count for
deduplication. A small progress file records the target tables and the status of the latest delivery.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill import schema
from clickmill.operators import cleaning
from clickmill.operators.funnels import FUNNEL_INPUT
from clickmill.sources import catalog, files
from clickmill.sources.tables import Table, StateLog

# The columns of the valid events required to build each table.
TABLE_INPUTS = {
    catalog.CLEANED_EVENTS: schema.FLAT_COLUMNS,
    catalog.DAILY_USER_SUMMARY: (*FUNNEL_INPUT, "session_id", "purchase_value"),
    catalog.HOURLY_EVENT_VOLUME: (*FUNNEL_INPUT, "session_id", "hour"),
    catalog.COUNTRY_DEVICE_BREAKDOWN: (*FUNNEL_INPUT, "country_code", "device_type"),
    catalog.FUNNEL_ANALYSIS: FUNNEL_INPUT,
}


class DeliveryRejectedError(ValueError):
    """Raised when applying a delivery would not produce the same tables as a full refresh."""


@dataclass(frozen=True)
class Journal:
    """Tracks ingested events and delivery progress for ``tables`` under ``root``."""

    spark: SparkSession
    root: str
    tables: Sequence[Table] = tuple(TABLE_INPUTS)

    @cached_property
    def log(self) -> StateLog:
        """The per-delivery log of each event ID's first occurrence, with its verdict and the tables' input columns."""
        required_columns = {
            name for table in self.tables for name in TABLE_INPUTS[table]
        }
        log_schema = StructType(
            [
                field
                for field in catalog.CLEANED_EVENTS.schema
                if field.name in required_columns
            ]
        )
        return StateLog(
            f"{self.root}/event_journal", log_schema.add("verdict", "string")
        )

    @property
    def _progress_path(self) -> str:
        # Stored inside the log directory, so resetting the log also clears the progress.
        return f"{self.log.path}/_progress.json"

    @property
    def _table_names(self) -> list[str]:
        return sorted(table.name for table in self.tables)

    def _progress(self) -> dict:
        progress = json.loads(files.read_text(self.spark, self._progress_path) or "{}")
        if progress.get("tables") != self._table_names:
            raise DeliveryRejectedError(
                f"{self.root} was not loaded with a journal for {', '.join(self._table_names)}"
            )
        return progress

    def exists(self) -> bool:
        """Check whether a journal exists under ``root``."""
        return files.exists(self.spark, self.log.path)

    def latest(self) -> int:
        """Return the batch ID of the latest delivery."""
        return self._progress()["delivery"]

    def record(self, batch_id: int, is_applied: bool) -> None:
        """Record a delivery as either in progress or applied to all tables."""
        progress = {
            "tables": self._table_names,
            "delivery": batch_id,
            "is_applied": is_applied,
        }
        files.write_text(self.spark, self._progress_path, json.dumps(progress))

    def begin(self, batch_id: int) -> None:
        """Start a retry of the latest delivery, or the next one if the latest is fully applied. Reject any other."""
        progress = self._progress()
        allowed_ids = {
            progress["delivery"],
            progress["delivery"] + progress["is_applied"],
        } - {0}
        if batch_id not in allowed_ids:
            expected = " or ".join(map(str, sorted(allowed_ids)))
            raise DeliveryRejectedError(
                f"delivery {batch_id} is out of order: {self.root} can only take {expected}"
            )
        self.record(batch_id, is_applied=False)

    def enter(self, deduped_df: DataFrame, batch_id: int) -> None:
        """Write the events first seen in this delivery, with their verdicts. Delivery 0 resets the journal."""
        self.log.put(
            cleaning.with_date_and_hour(cleaning.fill_defaults(deduped_df)),
            batch_id,
            start_anew=batch_id == 0,
        )
