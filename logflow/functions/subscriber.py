"""Subscriber numbers carried by the carrier gateway in two request headers.

``msisdn`` is the main number and ``xcall`` the fallback; each is the text
``-`` when the gateway sent none. A null field (a record from a parser that
could not read the header) is a different thing from ``-`` and is kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the gateway writes when it has no number.
MISSING = "-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_number(c: Column | str, missing: str = MISSING) -> Column:
    """True unless the field is exactly ``missing``; a null field counts as present.

    This is the export job's test, which never yields null.
    """
    return ~F.equal_null(_col(c), F.lit(missing))


def resolve_mobile_number(
    msisdn: Column | str = "msisdn",
    xcall: Column | str = "xcall",
    missing: str = MISSING,
) -> Column:
    """The main number, or the fallback when the main one is exactly ``missing``.

    Values are passed through untouched (no trimming or validation), and a
    null main number stays null.
    """
    m = _col(msisdn)
    return F.when(m == F.lit(missing), _col(xcall)).otherwise(m)
