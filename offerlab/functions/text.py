"""String normalisation used wherever categorical text is compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of categorical values: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"


def col_of(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def tidy(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    return F.lower(F.btrim(col_of(c), F.lit(EDGE_WHITESPACE)))
