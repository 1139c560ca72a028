"""Which requests identify a subscriber, and which are ad clicks.

Two identity rules exist side by side because the export job and the SQL
report disagree on them, and both results are in use:

* **loose** (export job): ``msisdn`` present, or ``xcall`` present and a
  method. A field is present unless it is exactly ``-``; null counts as
  present, and the test never yields null.
* **strict** (SQL report): (``msisdn <> '-'`` or ``xcall <> '-'``) and a
  method, under SQL three-valued logic: a comparison with null is unknown,
  and unknown drops the row.

Every row the strict rule keeps is also kept by the loose rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.subscriber import MISSING, has_number

# Text in a request target that marks an ad click: the ad server's click
# script. Matched literally, case-sensitively, anywhere in the target.
CLICK_MARKER = "ck.php"


ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_identity(
    msisdn: ColumnOrName = "msisdn",
    xcall: ColumnOrName = "xcall",
    verb: ColumnOrName = "verb",
    missing: str = MISSING,
) -> Column:
    """The export job's rule; never null."""
    return has_number(msisdn, missing) | (has_number(xcall, missing) & _col(verb).isNotNull())


def strict_identity(
    msisdn: ColumnOrName = "msisdn",
    xcall: ColumnOrName = "xcall",
    verb: ColumnOrName = "verb",
    missing: str = MISSING,
) -> Column:
    """The SQL report's rule; null (unknown) when a compared number is null."""
    m, x = _col(msisdn), _col(xcall)
    return ((m != F.lit(missing)) | (x != F.lit(missing))) & _col(verb).isNotNull()


def is_click(url: ColumnOrName = "url", marker: str = CLICK_MARKER) -> Column:
    """Literal substring test; a null target gives null, which no filter keeps.

    Left as a plain ``contains`` so that a filter on a Parquet table is pushed
    down to the scan.
    """
    return _col(url).contains(marker)


def identified_loose(df: DataFrame, missing: str = MISSING) -> DataFrame:
    return df.where(loose_identity(missing=missing))


def identified_strict(df: DataFrame, missing: str = MISSING) -> DataFrame:
    return df.where(strict_identity(missing=missing))


def click_requests(df: DataFrame, marker: str = CLICK_MARKER) -> DataFrame:
    return df.where(is_click("url", marker))


def identity_disagreement(df: DataFrame, missing: str = MISSING) -> DataFrame:
    """Rows the loose rule keeps and the strict rule drops (strict false or unknown)."""
    strict = F.coalesce(strict_identity(missing=missing), F.lit(False))
    return df.where(loose_identity(missing=missing) & ~strict)
