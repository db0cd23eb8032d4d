"""Shared settings of the layer builds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.parsing import SHOP_TIME_ZONE

# Load time used when a run does not pass its own.
DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"


def load_time(at: str | _dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal for a run's load time.

    Built from text so the value does not depend on the session time zone.
    """
    if at is None:
        at = DEFAULT_LOAD_TIME
    if isinstance(at, _dt.datetime):
        at = at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(at).cast("timestamp_ntz")


def shop_time_now() -> Column:
    """The present time on the shop's clock, whatever the session's time zone."""
    return F.convert_timezone(None, F.lit(SHOP_TIME_ZONE), F.localtimestamp())


def month_label(c: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp, as the time dimension labels months."""
    return F.date_format(c, "yyyy-MM")


def stamp_ingestion(df, at: str | _dt.datetime | None = None, name: str = "ingestion_timestamp"):
    """Add the load-time column.

    ``at`` pins the value (text or datetime, read without a zone) so reruns
    are reproducible; ``None`` uses the default load time; ``"now"`` stamps
    the processing time as shop wall-clock time (one value per query).
    """
    value = shop_time_now() if at == "now" else load_time(at)
    return df.withColumn(name, value)
