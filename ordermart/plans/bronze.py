"""Bronze: the order feed typed, one row per feed row, nothing dropped."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import parse_feed_date, parse_feed_timestamp, truncate_to_int
from ordermart.plans.common import load_time
from ordermart.schemas import DATE_COLUMNS, FEED_COLUMNS, INT_COLUMNS, TIMESTAMP_COLUMNS

LANDING_COLUMNS = ["batch_id", "landed_at"]
BRONZE_COLUMNS = FEED_COLUMNS + ["ingestion_timestamp"] + LANDING_COLUMNS


def bronze_orders(records: DataFrame, at: str | _dt.datetime | None = None) -> DataFrame:
    """Type the feed records and stamp the load time.

    The six timestamp strings become shop wall-clock ``timestamp_ntz``, the
    review creation date a ``date``, the photo count an ``int`` (truncated;
    NaN or out of range gives NULL). Text, doubles and the zip prefix pass
    unchanged. Landing columns (``batch_id``, ``landed_at``) are carried when
    the input has them. All typing happens in one projection.
    """
    typed = {c: parse_feed_timestamp(c) for c in TIMESTAMP_COLUMNS}
    typed.update({c: parse_feed_date(c) for c in DATE_COLUMNS})
    typed.update({c: truncate_to_int(c) for c in INT_COLUMNS})
    typed["ingestion_timestamp"] = load_time(at)
    cols = FEED_COLUMNS + ["ingestion_timestamp"] + [c for c in LANDING_COLUMNS if c in records.columns]
    return records.withColumns(typed).select(*cols)


def unparsed_values(feed: DataFrame) -> DataFrame:
    """Per typed column, feed values that were present but became NULL.

    Present means non-NULL, not blank after trimming spaces and not ``nan``
    or ``NaT`` in any case; for the photo count, a non-NaN double whose int
    is NULL. ``example`` is the smallest such value by code point (photo
    counts written in plain decimal notation). One aggregation pass over the
    feed, then an unpivot of the per-column results.
    """
    aggs = []
    names = TIMESTAMP_COLUMNS + DATE_COLUMNS
    for c in names:
        parsed = parse_feed_date(c) if c in DATE_COLUMNS else parse_feed_timestamp(c)
        present = F.col(c).isNotNull() & ~F.lower(F.trim(F.col(c))).isin("", "nan", "nat")
        bad = present & parsed.isNull()
        aggs += [F.count(F.when(bad, 1)).alias(f"{c}__n"), F.min(F.when(bad, F.col(c))).alias(f"{c}__x")]
    photos = F.col("product_photos_qty")
    bad_photo = photos.isNotNull() & ~F.isnan(photos) & truncate_to_int(photos).isNull()
    photo_text = F.regexp_replace(F.format_number(photos, 1), ",", "")
    aggs += [
        F.count(F.when(bad_photo, 1)).alias("product_photos_qty__n"),
        F.min(F.when(bad_photo, photo_text)).alias("product_photos_qty__x"),
    ]
    wide = feed.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("unparsed"), F.col(f"{c}__x").cast("string").alias("example"))
                for c in names + ["product_photos_qty"]
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*").filter(F.col("unparsed") > 0)


def _unparsed_sql() -> str:
    from ordermart.plans.sql_parts import nan_safe, sql_photos, sql_timestamp

    parts = []
    for c in TIMESTAMP_COLUMNS + DATE_COLUMNS:
        bad = f"{c} IS NOT NULL AND lower(trim({c}, ' ')) NOT IN ('', 'nan', 'nat') AND ({sql_timestamp(c)}) IS NULL"
        parts.append(f"SELECT '{c}' AS \"column\", count(*) AS unparsed, min({c}) AS example FROM order_feed WHERE {bad}")
    photo_bad = "product_photos_qty IS NOT NULL AND NOT isnan(product_photos_qty) AND (" + sql_photos("product_photos_qty") + ") IS NULL"
    parts.append(
        "SELECT 'product_photos_qty', count(*), min(printf('%.1f', product_photos_qty)) FROM order_feed WHERE " + photo_bad
    )
    return nan_safe("SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE unparsed > 0")


# Reference SQL (DuckDB), compared with the DataFrame code in tests.
BRONZE_UNPARSED_VALUES_SQL = _unparsed_sql()
