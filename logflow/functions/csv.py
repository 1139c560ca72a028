"""CSV field encodings as column expressions.

Each encoder turns any column into the text of one CSV field, so a table can
be rendered as CSV lines inside the JVM and written with the text sink. The
four quoting modes follow the usual CSV writer conventions:

* ``all``: every field quoted, inner quotes doubled.
* ``minimal``: quoted only when it holds CR, LF, the quote or the delimiter.
* ``none``: never quoted; the escape character goes before each delimiter and
  nothing else is escaped, so such output cannot always be read back.
* ``nonnumeric``: text that looks like an unsigned decimal number (digits,
  optionally one dot after a leading digit; Unicode digits count) or is empty
  is left bare; anything else is quoted. The text is tested, not the type.

A null field is written as an empty value (``""`` when every field is quoted),
so it never shifts the fields after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Quoting(str, Enum):
    ALL = "all"
    MINIMAL = "minimal"
    NONE = "none"
    NONNUMERIC = "nonnumeric"


@dataclass(frozen=True)
class CsvDialect:
    """Delimiter, quote, escape (used only when quoting is ``none``) and line terminator."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    line_terminator: str = "\n"
    quoting: Quoting = Quoting.ALL

    def with_quoting(self, quoting: Quoting | str) -> CsvDialect:
        return CsvDialect(self.delimiter, self.quote, self.escape, self.line_terminator, Quoting(quoting))


# The export's dialect: comma, double quote, every field quoted.
EXPORT_DIALECT = CsvDialect()

# Text left bare by the non-numeric mode: empty, or decimal digits with at
# most one dot that follows a digit.
NUMBER_LIKE = r"\A(?:\p{Nd}+(?:\.\p{Nd}*)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(c: Column | str) -> Column:
    """The field as text; null becomes the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def _quoted(v: Column, d: CsvDialect) -> Column:
    q = F.lit(d.quote)
    return F.concat(q, F.replace(v, q, F.lit(d.quote * 2)), q)


def quote_all(c: Column | str, dialect: CsvDialect = EXPORT_DIALECT) -> Column:
    return _quoted(field_text(c), dialect)


def quote_minimal(c: Column | str, dialect: CsvDialect = EXPORT_DIALECT) -> Column:
    v = field_text(c)
    must = (
        v.contains("\r")
        | v.contains("\n")
        | v.contains(dialect.quote)
        | v.contains(dialect.delimiter)
    )
    return F.when(must, _quoted(v, dialect)).otherwise(v)


def quote_none(c: Column | str, dialect: CsvDialect = EXPORT_DIALECT) -> Column:
    sep = dialect.delimiter
    return F.replace(field_text(c), F.lit(sep), F.lit(dialect.escape + sep))


def quote_nonnumeric(c: Column | str, dialect: CsvDialect = EXPORT_DIALECT) -> Column:
    v = field_text(c)
    return F.when(v.rlike(NUMBER_LIKE), v).otherwise(_quoted(v, dialect))


_ENCODERS = {
    Quoting.ALL: quote_all,
    Quoting.MINIMAL: quote_minimal,
    Quoting.NONE: quote_none,
    Quoting.NONNUMERIC: quote_nonnumeric,
}


def encode_field(c: Column | str, dialect: CsvDialect = EXPORT_DIALECT) -> Column:
    """One CSV field in the dialect's quoting mode."""
    return _ENCODERS[Quoting(dialect.quoting)](c, dialect)


def csv_line(columns: list[Column | str], dialect: CsvDialect = EXPORT_DIALECT) -> Column:
    """Fields joined by the delimiter: one CSV line without its terminator.

    Encoded fields are never null, so ``concat_ws`` keeps every position.
    """
    return F.concat_ws(dialect.delimiter, *[encode_field(c, dialect) for c in columns])
