"""Customer reach: how many different customers bought, for any mix of month, state and category.

Distinct counts can't be added up, but sketches of the customers can be merged.
One sketch is stored for each month, state and category, and every subtotal is
answered from these alone. New orders add sketches of their own, and no old order
is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.common import month_label
from ordermart.plans.warehouse import CUBE_COLUMNS
from ordermart.sources.store import TableStore

REACH_TABLE = ("gold", "customer_reach_sketches")
SKETCH_SIZE = 15
"""Binary logarithm of a full sketch's registers. The standard error is then about 0.6%; few customers are counted exactly."""


def add_to_reach(store: TableStore, items: DataFrame) -> None:
    """Append sketches of these order items' customers, one for each month, state and category."""
    cells = items.filter("customer_id is not null").withColumn("ANO_MES", month_label(F.col("order_purchase_timestamp")))
    sketch = F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")
    store.append(cells.groupBy(*CUBE_COLUMNS).agg(sketch), *REACH_TABLE)


def customer_reach_cube(store: TableStore) -> DataFrame:
    """Approximate number of different customers for each stored combination and all subtotals."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in CUBE_COLUMNS.items()]
    cube = store.read(*REACH_TABLE).cube(*CUBE_COLUMNS).agg(*flags, merged)
    return cube.filter("approx_customers > 0")  # the total over no rows is no group
