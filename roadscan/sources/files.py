"""Reading and writing trajectory files.

* ``read_table``        - a Parquet table by name from a folder.
* ``write_observations``/``read_observations`` - headerless observation CSV.
* ``write_text``        - text lines (reports, quarantine) as one folder of part files.

Writers always take the save mode from the caller: Spark's default ``error`` refuses
to replace earlier output, ``overwrite`` replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadscan.sources.csvlines import FIELDS, observation_schema

# CSV options shared by the writer and the reader: no header, RFC 4180 quoting
# (a quote inside a value is doubled), values kept exactly (no trimming), nulls
# as empty fields and empty text as two quotes.
_CSV = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# The reader turns an unquoted empty field into this mark, and the mark into null, so
# that a quoted empty field stays an empty text.
_READ = _CSV | {"nullValue": "\x00", "emptyValue": ""}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_observations(df: DataFrame, path: str, mode: str = "error", kind: str = "vehicle") -> None:
    """Write an observation table as headerless UTF-8 CSV, one line per row.

    Columns are written in the fixed order ``id,x,y,angle,speed,pos,<place>,time``.
    Doubles use the shortest text that reads back as the same double (``7.0``,
    ``13.89``, ``NaN``); a null is an empty field; a value holding a comma, quote or
    line break is quoted with inner quotes doubled; an empty text is ``""``.
    """
    df.select(*FIELDS[kind]).write.mode(mode).options(**_CSV).csv(path)


def write_observations_by_kind(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write mixed vehicle/person rows as CSV, one folder per kind, in one pass.

    ``df`` has ``kind, id, x, y, angle, speed, pos, place, time``; the vehicle rows
    land in ``<path>/kind=vehicle`` and the person rows in ``<path>/kind=person``,
    each as headerless ``id,x,y,angle,speed,pos,<lane|edge>,time``.
    """
    cols = ["kind", "id", "x", "y", "angle", "speed", "pos", "place", "time"]
    df.select(*cols).write.mode(mode).partitionBy("kind").options(**_CSV).csv(path)


def read_observations(
    spark: SparkSession,
    path: str,
    kind: str = "vehicle",
    mode: str = "FAILFAST",
    multi_line: bool = False,
    raw: bool = False,
) -> DataFrame:
    """Read a folder of observation CSV with the fixed 8-field schema (no inference).

    With ``raw`` every field is read as the text written (``6.10`` stays ``6.10``),
    for text-exact keys and lossless rewriting.  A time written as ``empty`` (before a
    trace's first timestep) is null.  Files stay splittable unless
    ``multi_line`` is set, which is only needed when a quoted value holds a line break.
    """
    schema = observation_schema(kind)
    text = [f.name for f in schema.fields if raw or f.name == "time"]
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in text else f.dataType) for f in schema.fields])
    reader = spark.read.schema(schema).options(**_READ).option("mode", mode)
    rows = reader.option("multiLine", "true" if multi_line else "false").csv(path)
    if raw:
        return rows
    time = F.when(F.col("time") != "empty", F.col("time"))
    if mode == "FAILFAST":
        wrong = time.isNotNull() & time.try_cast("double").isNull()
        time = F.when(wrong, F.raise_error(F.concat(F.lit("not a time: "), time))).otherwise(time)
    return rows.withColumn("time", time.try_cast("double"))


def write_text(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write a one-column DataFrame of text lines as UTF-8 part files, in its order."""
    lines.write.mode(mode).option("lineSep", "\n").text(path)
