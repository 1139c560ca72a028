"""Split raw access-log lines into named fields.

The default layout is nginx's ``combined`` format followed by the two quoted
subscriber headers::

    addr - user [time] "request" status bytes "referer" "user_agent" "msisdn" "xcall"

A line that does not fit is dropped (or set aside, see
:func:`unparsed_lines`). A request that is not ``VERB target HTTP/x`` keeps its
row with null ``verb`` and ``url``. Captured text is kept as written: no
trimming, case kept, ``-`` kept, status and byte count stay text.

Both patterns use Java regex with UNIX_LINES (``(?d)``), so only a line feed
ends a line for ``.`` and ``$``: a stray CR or Unicode line separator inside a
user agent is ordinary text, as it is in the written file.

Parsing runs the line pattern once per line: a ``regexp_replace`` writes all
groups into one text joined by a separator, which ``split`` then cuts apart;
the text comes back unchanged exactly when the line does not fit. That is
about eight times cheaper than one ``regexp_extract`` per field. A line that
already holds the separator character falls back to per-group extraction, so
the result is exact for any input. The request is split the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# nginx "combined" layout plus the quoted msisdn and xcall headers.
ACCESS_LINE_PATTERN = (
    r'^(\S+) \S+ \S+ \[([^\]]+)\] "([^"]*)" (\d{3}) (\S+) "([^"]*)" "(.*)" "([^"]*)" "([^"]*)"$'
)
# Capture groups of ACCESS_LINE_PATTERN, in order.
ACCESS_LINE_GROUPS = (
    "remote_addr",
    "date_time",
    "request",
    "response_code",
    "bytes_sent",
    "referer",
    "user_agent",
    "msisdn",
    "xcall",
)
# Request line: method, target, protocol.
REQUEST_PATTERN = r"^([A-Z]+) (\S+) HTTP/\S+$"

# Columns of a parsed access log, in order.
PARSED_COLUMNS = (
    "remote_addr",
    "date_time",
    "verb",
    "url",
    "response_code",
    "bytes_sent",
    "referer",
    "user_agent",
    "msisdn",
    "xcall",
)

_SEP = "\u0001"

# Names of the intermediate columns of parse_access_lines.
_WORK_COLUMNS = frozenset({"_v", "_j", "_g", "_r"})


@dataclass(frozen=True)
class LineLayout:
    """A line pattern, the column each capture group fills, and the request pattern.

    When ``groups`` names a ``request`` group, it is split into ``verb`` and
    ``url`` by ``request_pattern``; otherwise every group becomes a column.
    """

    line_pattern: str = ACCESS_LINE_PATTERN
    groups: tuple[str, ...] = ACCESS_LINE_GROUPS
    request_pattern: str = REQUEST_PATTERN

    @property
    def java_line_pattern(self) -> str:
        return "(?d)" + self.line_pattern

    @property
    def java_request_pattern(self) -> str:
        return "(?d)" + self.request_pattern

    @property
    def columns(self) -> tuple[str, ...]:
        out: list[str] = []
        for g in self.groups:
            out.extend(("verb", "url") if g == "request" else (g,))
        return tuple(out)


COMBINED_WITH_SUBSCRIBER = LineLayout()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits_layout(value: Column | str = "value", layout: LineLayout = COMBINED_WITH_SUBSCRIBER) -> Column:
    """True when a line fits the layout (false for null)."""
    return F.coalesce(_col(value).rlike(layout.java_line_pattern), F.lit(False))


def parse_access_lines(
    df: DataFrame,
    value: str = "value",
    layout: LineLayout = COMBINED_WITH_SUBSCRIBER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parsed rows of the lines in ``df[value]``; lines that do not fit give no row.

    ``keep`` names input columns to carry along in front of the parsed ones
    (for example a file path or line number).
    """
    clash = set(keep) & _WORK_COLUMNS
    if clash:
        raise ValueError(f"columns to keep may not be named {sorted(clash)}")
    pattern = layout.java_line_pattern
    if not (layout.line_pattern.startswith("^") and layout.line_pattern.endswith("$")):
        raise ValueError("a line layout must cover the whole line, from ^ to $")
    n = len(layout.groups)
    v = F.col(value)
    # One regex pass per line: regexp_replace writes every group into one
    # text joined by the separator, and leaves a line that does not match
    # without one. A line that already holds the separator (or a line feed) is
    # tested and cut the exact way.
    joined = F.regexp_replace(v, pattern, _SEP.join(f"${i}" for i in range(1, n + 1)))
    step1 = df.select(*keep, v.alias("_v"), joined.alias("_j"))
    odd = F.lit(n < 2) | F.col("_v").contains(_SEP) | F.col("_v").contains("\n")
    exact = F.array(*[F.regexp_extract("_v", pattern, i) for i in range(1, n + 1)])
    groups = (
        F.when(odd, F.when(F.col("_v").rlike(pattern), exact))
        .when(F.col("_j").contains(_SEP), F.split("_j", _SEP, -1))
    )
    # Each step is its own projection; Catalyst does not merge projections
    # when that would evaluate a regex twice.
    step2 = step1.select(*keep, groups.alias("_g"))
    g = F.col("_g")
    fields = {name: g[i] for i, name in enumerate(layout.groups)}
    carried = []
    if "request" in fields:
        # VERB and target hold no space, so "$1 $2" is unambiguous; the text
        # is unchanged exactly when the request does not fit.
        rp = layout.java_request_pattern
        step2 = step2.select(*keep, "_g", F.regexp_replace(fields["request"], rp, "$1 $2").alias("_r"))
        carried = ["_r"]
    out: list[Column] = []
    for name in layout.groups:
        if name == "request":
            ok = F.col("_r") != fields["request"]
            out.append(F.when(ok, F.substring_index("_r", " ", 1)).alias("verb"))
            out.append(F.when(ok, F.substring_index("_r", " ", -1)).alias("url"))
        else:
            out.append(fields[name].alias(name))
    # The fields leave through an inline of zero rows (no fit) or one row:
    # a filter on them (identity rule, click test) then stays above this
    # step. Through a plain projection Catalyst would push it down by copying
    # the split expression into the filter, running the regex again.
    rows = F.when(g.isNull(), F.array().cast(f"array<{_struct_ddl(layout)}>")).otherwise(
        F.array(F.struct(*out))
    )
    return step2.select(*keep, *carried, "_g", F.inline(rows)).drop("_g", *carried)


def _struct_ddl(layout: LineLayout) -> str:
    return "struct<" + ",".join(f"{c}:string" for c in layout.columns) + ">"


def unparsed_lines(
    df: DataFrame, value: str = "value", layout: LineLayout = COMBINED_WITH_SUBSCRIBER
) -> DataFrame:
    """The rows whose line does not fit the layout, unchanged."""
    return df.where(~fits_layout(value, layout))
