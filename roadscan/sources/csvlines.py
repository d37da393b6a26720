"""Headerless observation CSV, validated line by line.

The converter writes ``id,x,y,angle,speed,pos,<place>,time`` per observation, with
no header and no quoting; ``place`` is ``lane`` in vehicle files and ``edge`` in
person files.  The input here is a lines table ``(file, line_no, text)``, which keeps
each line's origin so bad lines can be quarantined with their position.

A line is valid when, after dropping one trailing carriage return, it splits on
commas into exactly 8 fields, the id and place are non-empty, the five numeric
fields are decimal numbers or ``NaN``, and the time is a decimal number or the word
``empty`` (written for observations before the first timestep; read as null).
Numbers may carry surrounding blanks.  Blank lines are neither valid nor bad.

Everything is a per-line expression, so parsing is map-only and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadscan.functions.columns import strip_cr

FIELDS = {
    "vehicle": ("id", "x", "y", "angle", "speed", "pos", "lane", "time"),
    "person": ("id", "x", "y", "angle", "speed", "pos", "edge", "time"),
}
NUMERIC = ("x", "y", "angle", "speed", "pos")

# A decimal number: optional sign, digits with at most one point, optional exponent.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMBER_OR_NAN = rf"^\s*(?:{_DECIMAL}|NaN)\s*$"
_TIME = rf"^\s*{_DECIMAL}\s*$"
# The word written for observations that precede the first timestep.
EMPTY_TIME = "empty"


def observation_schema(kind: str = "vehicle") -> T.StructType:
    """The fixed 8-field schema of a vehicle or person table."""
    place = FIELDS[kind][6]
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            *[T.StructField(f, T.DoubleType()) for f in NUMERIC],
            T.StructField(place, T.StringType()),
            T.StructField("time", T.DoubleType()),
        ]
    )


def _split(lines: DataFrame) -> DataFrame:
    clean = strip_cr("text")
    return lines.select(
        "file",
        "line_no",
        "text",
        clean.rlike(r"^\s*$").alias("_blank"),
        F.split(clean, ",", -1).alias("_f"),
    )


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _valid() -> Column:
    numbers = [_field(i).rlike(_NUMBER_OR_NAN) for i in range(1, 6)]
    cond = (F.size("_f") == 8) & (F.length(_field(0)) > 0) & (F.length(_field(6)) > 0)
    for n in numbers:
        cond = cond & n
    time_ok = (_field(7) == F.lit(EMPTY_TIME)) | _field(7).rlike(_TIME)
    return cond & time_ok & ~F.col("_blank")


def _of_kind(lines: DataFrame, kind: str | None) -> DataFrame:
    if kind is None:
        return lines
    return lines.where(F.col("file").startswith(f"{kind}/"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status``: ``valid``, ``bad`` or ``blank``, and its fields array."""
    s = _split(lines)
    status = F.when(F.col("_blank"), "blank").when(_valid(), "valid").otherwise("bad")
    return s.select("file", "line_no", "text", "_f", status.alias("status"))


def _typed(fields: tuple[str, ...]) -> list[Column]:
    cols = [_field(0).alias(fields[0])]
    for i, name in enumerate(fields[1:6], start=1):
        cols.append(F.trim(_field(i)).try_cast("double").alias(name))
    cols.append(_field(6).alias(fields[6]))
    t = _field(7)
    cols.append(F.when(t == F.lit(EMPTY_TIME), F.lit(None)).otherwise(F.trim(t)).try_cast("double").alias("time"))
    return cols


def observation_rows(lines: DataFrame, kind: str = "vehicle") -> DataFrame:
    """Typed rows of the valid lines of ``kind`` files: ``(file, line_no, <8 fields>)``.

    Numbers become doubles (``NaN`` included) and the time ``empty`` becomes null.
    Repeated lines each give a row.
    """
    fields = FIELDS[kind]
    c = classify_lines(_of_kind(lines, kind))
    return c.where(F.col("status") == "valid").select("file", "line_no", *_typed(fields))


def bad_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Every non-blank line that is not valid: ``(file, line_no, text)``, text as stored.

    Headers, short and over-long lines and lines with an empty or non-numeric number
    all land here.  With ``kind`` only files of that kind are considered.
    """
    c = classify_lines(_of_kind(lines, kind))
    return c.where(F.col("status") == "bad").select("file", "line_no", "text")


def text_rows(lines: DataFrame, kind: str = "vehicle") -> DataFrame:
    """Lines of ``kind`` files with exactly 8 fields, every field as the text written.

    Nothing is trimmed or parsed, so ``6.1`` and ``6.100000`` stay different and a
    header line is kept as text.
    """
    fields = FIELDS[kind]
    s = _split(_of_kind(lines, kind))
    s = s.where(~F.col("_blank") & (F.size("_f") == 8))
    return s.select("file", "line_no", *[_field(i).alias(f) for i, f in enumerate(fields)])


def valid_text_rows(lines: DataFrame, kind: str = "vehicle") -> DataFrame:
    """Valid lines of ``kind`` files with every field as written plus the typed ``time``.

    For text-exact keys: ``(file, line_no, id, x, y, angle, speed, pos, <place>,
    time_text, time)`` where ``time`` is null for ``empty``.
    """
    fields = FIELDS[kind]
    c = classify_lines(_of_kind(lines, kind)).where(F.col("status") == "valid")
    t = _field(7)
    return c.select(
        "file",
        "line_no",
        *[_field(i).alias(f) for i, f in enumerate(fields[:7])],
        t.alias("time_text"),
        F.when(t == F.lit(EMPTY_TIME), F.lit(None)).otherwise(F.trim(t)).try_cast("double").alias("time"),
    )


def all_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of all files: ``(kind, file, line_no, id, ..., place, time)``.

    ``kind`` is the folder of the file, and ``place`` the lane of a vehicle or the edge of
    a person.
    """
    valid = classify_lines(lines).where(F.col("status") == "valid")
    kind = F.substring_index("file", "/", 1).alias("kind")
    return valid.select(kind, "file", "line_no", *_typed(("id", *NUMERIC, "place", "time")))


def load_report(lines: DataFrame) -> DataFrame:
    """Per file: its lines by kind, the rows without a time, and the times it spans.

    ``(file, n_lines, n_blank, n_valid, n_bad, n_no_time, first_time, last_time)``.
    """
    c = classify_lines(lines)
    valid = F.col("status") == "valid"
    time = F.when(valid & (_field(7) != EMPTY_TIME), F.trim(_field(7)).try_cast("double"))
    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("blank", "valid", "bad")],
        F.count_if(valid & (_field(7) == EMPTY_TIME)).alias("n_no_time"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    )
