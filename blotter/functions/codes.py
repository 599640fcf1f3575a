"""Column expressions for offence codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.util import ColumnOrName, col

# Width of the canonical offence-code key.
CODE_WIDTH = 4


def code_key(code: ColumnOrName, width: int = CODE_WIDTH) -> Column:
    """Canonical join key of an offence code.

    Left-pads with '0' to ``width`` characters, then turns every space into '0'.
    Longer codes keep their length (``lpad`` alone would truncate them).  So
    ``676`` gives ``0676``, ``1 A`` gives ``010A``, empty gives ``0000`` and
    ``12345`` stays.  A null code stays null and therefore matches nothing.
    """
    c = col(code)
    padded = F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))
    return F.translate(padded, " ", "0")


def index_flag_is_set(flag: ColumnOrName) -> Column:
    """True iff the flag text starts with a capital ``I`` (``I``, ``INDEX``); never null."""
    return F.coalesce(col(flag).startswith("I"), F.lit(False))
