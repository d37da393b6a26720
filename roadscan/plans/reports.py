"""Report text: one line per result row, in the original jobs' line formats.

``format_report`` returns ``(line, <sort keys>)`` and ``write_report`` writes the
lines as text part files in report order.  Ordering is a global sort (range
partitioned, so it spreads over tasks); no report is forced into one file.

Line formats:

* lanes - ``<lane>\\t<n_obs>`` (a null lane prints as empty text), by the lane's bytes;
* stuck - ``id: <id> count = <n>, min = <first>, max = <last>``, by the bytes of
  ``id,x,y,lane``;
* gaps  - ``id: <id> <prev_tick>-<tick>``, by integer id (other ids first, by text),
  then id text, then tick;
* jumps - ``<id> - <tick> d: <distance> s: <speed>``, same order as gaps; the
  distance is rounded half up to millimetres unless ``exact`` is set.

Numbers print in Java's shortest double form (``13.89``, ``0.0``, ``1.0E7``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscan.functions.columns import int_order, number_text
from roadscan.sources.files import write_text

KINDS = ("lanes", "edges", "stuck", "gaps", "jumps", "gaps_compat", "jumps_compat")


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def format_report(df: DataFrame, kind: str) -> tuple[DataFrame, list[Column]]:
    """Render ``df`` as report lines; returns ``(lines_df, order)`` to sort by."""
    if kind in ("lanes", "edges"):
        place = df.columns[0]
        out = df.select(
            F.concat(F.coalesce(F.col(place), F.lit("")), F.lit("\t"), _text("n_obs")).alias("line"),
            F.col(place).alias("_k0"),
        )
        return out, [F.col("_k0").asc_nulls_first()]
    if kind == "stuck":
        place = df.columns[3]
        spot = F.concat_ws(
            ",",
            *[F.coalesce(number_text(c) if c in ("x", "y") else F.col(c), F.lit("")) for c in ("id", "x", "y", place)],
        )
        out = df.select(
            F.concat(
                F.lit("id: "), F.col("id"), F.lit(" count = "), _text("n_obs"),
                F.lit(", min = "), _text("first_tick"), F.lit(", max = "), _text("last_tick"),
            ).alias("line"),
            spot.alias("_k0"),
        )
        return out, [F.col("_k0")]
    if kind in ("gaps", "gaps_compat"):
        line = F.concat(F.lit("id: "), _text("id"), F.lit(" "), _text("prev_tick"), F.lit("-"), _text("tick"))
        return _id_ordered(df, line, extra="prev_tick")
    if kind in ("jumps", "jumps_compat"):
        d = F.col("distance_m") if kind == "jumps_compat" else F.round("distance_m", 3)
        line = F.concat(
            _text("id"), F.lit(" - "), _text("tick"), F.lit(" d: "), number_text(d), F.lit(" s: "), number_text("speed")
        )
        return _id_ordered(df, line, extra="distance_m")
    raise ValueError(f"unknown report kind {kind!r}; expected one of {KINDS}")


def _id_ordered(df: DataFrame, line: Column, extra: str) -> tuple[DataFrame, list[Column]]:
    out = df.select(
        line.alias("line"),
        int_order("id").alias("_k0"),
        F.col("id").alias("_k1"),
        F.col("tick").alias("_k2"),
        F.col(extra).alias("_k3"),
    )
    return out, [F.col("_k0").asc_nulls_first(), F.col("_k1"), F.col("_k2"), F.col("_k3")]


def report_lines(df: DataFrame, kind: str) -> DataFrame:
    """Just the ``line`` column of a report (unordered)."""
    out, _ = format_report(df, kind)
    return out.select("line")


def write_report(df: DataFrame, kind: str, path: str, mode: str = "error") -> None:
    """Write the report for ``df`` as UTF-8 text part files in report order."""
    out, order = format_report(df, kind)
    write_text(out.orderBy(*order).select("line"), path, mode)
