"""Number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or
# exponent, optional white space around.  Units such as '%' or 'K' never match.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that it never counts as a value."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def safe_double(text) -> Column:
    """A double where the text is a plain number, otherwise null."""
    t = _col(text)
    stripped = F.regexp_replace(t, r"^\s+|\s+$", "")
    return nan_to_null(F.when(t.rlike(PLAIN_NUMBER), stripped.try_cast("double")))
