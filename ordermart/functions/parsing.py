"""Typing of feed strings.

The API sends timestamps as pattern-less strings. Three forms are accepted:

* ``yyyy-MM-dd HH:mm:ss`` - shop wall-clock time, kept as given even inside a
  daylight-saving gap (it is stored without a zone);
* ``yyyy-MM-dd`` - midnight of that day;
* ISO-8601 ending in ``Z`` - UTC, converted to the shop's wall-clock time.

Anything else (``nan``, ``NaT``, empty, ``dd/MM/yyyy``, impossible dates such
as February 30th) becomes NULL instead of failing the load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_TIME_ZONE = "America/Sao_Paulo"

# Wall-clock time or a bare date, in one pattern so each value is matched once.
_LOCAL = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(c: Column | str, zone: str = SHOP_TIME_ZONE) -> Column:
    """Parse a feed timestamp string into ``timestamp_ntz`` wall-clock time."""
    s = _col(c)
    local = s.try_cast("timestamp_ntz")
    utc = F.regexp_replace(s, "Z$", "").try_cast("timestamp_ntz")
    return F.when(s.rlike(_LOCAL), local).when(
        s.endswith("Z") & s.rlike(_ISO_UTC), F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    )


def parse_feed_date(c: Column | str, zone: str = SHOP_TIME_ZONE) -> Column:
    """The calendar date of a feed timestamp string of the accepted forms."""
    return parse_feed_timestamp(c, zone).cast("date")


def truncate_to_int(c: Column | str) -> Column:
    """Double to int, truncating toward zero; NaN and out-of-range become NULL."""
    return _col(c).try_cast("int")
