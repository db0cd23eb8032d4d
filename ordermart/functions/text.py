"""Review text cleaning.

A text is missing when it is NULL, empty, only ASCII spaces, or ``nan`` in any
case once ASCII spaces are trimmed. Spark's ``trim`` strips only the space
character, so a tab or a no-break space is real text and is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement for a missing review text (NFC form, with a precomposed a-tilde).
MISSING_TEXT = "Não informado"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True for NULL, blank (ASCII spaces only) or ``nan`` in any case."""
    s = _col(c)
    return s.isNull() | F.lower(F.trim(s)).isin("", "nan")


def fill_missing_text(c: Column | str, default: str = MISSING_TEXT) -> Column:
    """Replace a missing text by ``default``; other values pass untrimmed."""
    s = _col(c)
    return F.when(is_missing_text(s), F.lit(default)).otherwise(s)
