"""Column-level functions: parsing, text cleaning, money and status rules.

All are built from native Spark expressions so they stay inside whole-stage
code generation and are pushed down where Spark can push them.
"""

from ordermart.functions.money import money, money_sum
from ordermart.functions.parsing import parse_feed_date, parse_feed_timestamp, truncate_to_int
from ordermart.functions.status import is_kept_status
from ordermart.functions.text import MISSING_TEXT, fill_missing_text, is_missing_text

__all__ = [
    "MISSING_TEXT",
    "fill_missing_text",
    "is_kept_status",
    "is_missing_text",
    "money",
    "money_sum",
    "parse_feed_date",
    "parse_feed_timestamp",
    "truncate_to_int",
]
