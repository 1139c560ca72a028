"""CSV encoding of whole tables, as DataFrame to DataFrame steps.

Rows stay in the JVM: each field is encoded with a column expression and the
line is built with ``concat_ws``; the text sink then writes the lines. No
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.csv import EXPORT_DIALECT, CsvDialect, csv_line, encode_field


def encode_fields(
    df: DataFrame,
    columns: Sequence[str],
    dialect: CsvDialect = EXPORT_DIALECT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``keep`` columns unchanged, then each of ``columns`` as one encoded CSV field."""
    return df.select(*keep, *[encode_field(c, dialect).alias(c) for c in columns])


def render_csv_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    dialect: CsvDialect = EXPORT_DIALECT,
    keep: Sequence[str] = (),
    name: str = "value",
) -> DataFrame:
    """``keep`` columns, then one text column ``name`` holding each row as a CSV line.

    ``columns`` defaults to all columns of ``df`` in table order. Values of any
    type are turned into text first (numbers as Spark prints them).
    """
    cols = list(df.columns if columns is None else columns)
    return df.select(*[F.col(k) for k in keep], csv_line(cols, dialect).alias(name))
