"""Sources and sinks: the order feed, landed API pages, earlier dimensions,
and the layered table store (Parquet by default, JDBC as an option)."""

from ordermart.sources.feed import read_api_pages, read_dim_customer_prev, read_dim_product_prev, read_order_feed, read_source
from ordermart.sources.store import TableStore

__all__ = [
    "TableStore",
    "read_api_pages",
    "read_dim_customer_prev",
    "read_dim_product_prev",
    "read_order_feed",
    "read_source",
]
