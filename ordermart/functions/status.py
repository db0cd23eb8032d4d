"""The silver status filter.

Rows whose ``order_status`` is NULL or exactly ``unavailable`` are dropped.
The comparison is case- and space-sensitive, so ``Unavailable`` and
``unavailable `` stay. It is a plain comparison so Spark pushes it down to
the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DROPPED_STATUS = "unavailable"


def is_kept_status(c: Column | str = "order_status", value: str = DROPPED_STATUS) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return s.isNotNull() & (s != F.lit(value))
