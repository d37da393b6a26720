"""Floating-car-data XML traces, read from a table of lines or straight from files.

A trace is XML text in which ``<timestep time="T">`` tags precede that second's
``<vehicle .../>`` and ``<person .../>`` elements.  Both inputs are first brought into
one form, a row per timestep with the text up to the next one:

* a lines table ``(file, line_no, text)`` is put together in blocks of lines, and what
  stands before a block's first timestep is moved to the block before it, so that
  elements and tags may be broken over any lines;
* files are read by Spark's text reader with ``<timestep`` as the line end, which splits
  large files and needs no shuffle.

Then a timestep's elements are cut out by one pattern and take its time.  Only elements
that follow a self-closing timestep need the time of an earlier one; they look it up in
a narrow table of times.  A file is never held in one task, but the text of one timestep is.

Attributes are read by name in any order, extra ones are ignored, a missing one is
null, and XML entities are decoded in the typed form.  The ``_text`` forms keep every
value exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadscan.functions.columns import strip_cr

VEHICLE_FIELDS = ("id", "x", "y", "angle", "speed", "pos", "lane")
PERSON_FIELDS = ("id", "x", "y", "angle", "speed", "pos", "edge")
NUMERIC_FIELDS = ("x", "y", "angle", "speed", "pos")

# Lines put together before timesteps are cut out.
BLOCK_LINES = 20_000

# Repeated groups below are possessive: Java's matcher otherwise recurses once per
# repetition, and a long tag or comment overflows its stack.  No '<' may stand inside a
# tag, so a quote that is never closed spoils its own tag only.

# One attribute: name, optional blanks around '=', then a double-quoted value.
_ATTR = r'([^\s=<>/"]+)\s*=\s*"([^"]*)"'
# A complete self-closing vehicle or person element.
_ELEMENT = r'<(?:vehicle|person)(?:\s+[^\s=<>/"]+\s*=\s*"[^"<]*")*+\s*/>'
# The rest of a timestep tag after its name, and a whole tag's beginning.
_STEP_REST = r'(?=[\s/>])(?:[^"<>]++|"[^"<]*+")*+>'
_STEP = f"<timestep(?={_STEP_REST})"


def _attr(text: Column, name: str) -> Column:
    """The value of attribute ``name`` in a tag's text, or null if it is absent."""
    return _lookup(F.regexp_extract_all(text, F.lit(_ATTR), 1), F.regexp_extract_all(text, F.lit(_ATTR), 2), name)


def _lookup(names: Column, values: Column, name: str) -> Column:
    """The value paired with the first occurrence of ``name``, or null."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def _attributes(elements: DataFrame) -> DataFrame:
    """Tokenise each element's attributes once: adds arrays ``_names`` and ``_values``."""
    e = F.col("element")
    return elements.select(
        "*",
        F.regexp_extract_all(e, F.lit(_ATTR), 1).alias("_names"),
        F.regexp_extract_all(e, F.lit(_ATTR), 2).alias("_values"),
    )


def decode_entities(c: Column) -> Column:
    """Decode the five predefined XML entities (``&amp;`` last, so it decodes once)."""
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def _timesteps(lines: DataFrame, block_lines: int) -> DataFrame:
    """A lines table as ``(file.file, block, seq, rest)``, one row per timestep.

    ``rest`` is the text after ``<timestep``, up to the next one; ``seq`` orders a file's
    timesteps.  The text before the first one is a row with ``seq`` -1.
    """
    block = F.coalesce(F.floor(F.col("line_no") / block_lines), F.lit(0).cast("long"))
    line = F.struct("line_no", strip_cr("text").alias("text"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("line")), lambda x: x["text"]), "\n")
    # The file is a struct until the end: that is never null, and joins add no filters
    # that would keep Spark from sharing one scan and shuffle of the lines.
    texts = lines.select(F.struct("file").alias("file"), block.alias("block"), line.alias("line")).groupBy("file", "block").agg(joined.alias("text"))
    texts = texts.select("file", "block", F.split("text", _STEP, 2).alias("cut"))

    # What stands before a block's first timestep belongs to the last block that has one.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    owner = F.coalesce(F.max(F.when(F.size("cut") > 1, F.col("block"))).over(earlier), F.lit(-1).cast("long"))
    leads = texts.select("file", "block", owner.alias("owner"), F.col("cut")[0].alias("text"))
    leads = leads.groupBy("file", F.col("owner").alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda x: x["text"]), "\n").alias("more")
    )
    own = texts.where(F.size("cut") > 1).select("file", "block", F.col("cut")[1].alias("text")).join(leads, ["file", "block"], "left")
    steps = own.select("file", "block", F.posexplode(F.split(F.concat_ws("\n", "text", "more"), _STEP, -1)).alias("at", "rest"))
    steps = steps.select("file", "block", (F.col("block") * (1 << 31) + F.col("at")).alias("seq"), "rest")
    # A tag broken by the end of a block is only whole now, even before the first timestep.
    first = leads.where("block = -1").select("file", "block", F.posexplode(F.split("more", _STEP, -1)).alias("at", "rest"))
    first = first.select("file", "block", (F.col("at") - (1 << 31)).alias("seq"), "rest")
    return _headed(steps.unionByName(first), F.col("seq") == -(1 << 31))


def _headed(steps: DataFrame, before_first: Column) -> DataFrame:
    """Adds each timestep's own tag: ``is_step``, ``opening`` and ``time_text``.

    Text before the first timestep, and after a broken tag, is no timestep.
    """
    head = F.when(before_first, "").otherwise(F.regexp_extract("rest", f"^{_STEP_REST}", 0))
    steps = steps.withColumn("head", head).withColumn("is_step", F.col("head") != "")
    opening = F.col("is_step") & ~F.col("head").rlike(r"/\s*>$")
    return steps.withColumn("opening", opening).withColumn("time_text", _attr(F.col("head"), "time")).drop("head")


def _with_time(steps: DataFrame) -> DataFrame:
    """``steps`` with elements, with the time of the last opening timestep up to each."""
    # Times are read on their own, one number per simulated second, so no text is
    # sorted or shuffled for them.
    upto = Window.partitionBy("file").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("opening"), F.struct("time_text")), ignorenulls=True).over(upto)
    times = steps.select("file", "seq", last["time_text"].alias("time_text"))
    late = steps.where(~F.col("opening") & F.col("rest").rlike("<(?:vehicle|person)")).drop("time_text")
    return steps.where("opening").unionByName(late.join(times, ["file", "seq"], "left"))


def _elements(steps: DataFrame) -> DataFrame:
    """Complete elements of timesteps: ``(file, kind, element, time_text)``."""
    found = F.explode(F.regexp_extract_all("rest", F.lit(_ELEMENT), 0))
    el = _with_time(steps).select("file.file", found.alias("element"), "time_text")
    kind = F.when(F.col("element").startswith("<vehicle"), "vehicle").otherwise("person")
    return el.select("file", kind.alias("kind"), "element", "time_text")


def trace_elements(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every complete vehicle and person element: ``(file, kind, element, time_text)``.

    ``time_text`` is the time attribute of the last opening timestep tag before it.
    """
    return _elements(_timesteps(lines, block_lines))


def trace_bad_elements(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Vehicle and person elements that are not complete: ``(file, line_no, kind, text)``.

    Cut off at the end of a file, not self-closing, or with a malformed attribute;
    ``line_no`` is the line the element starts on and ``text`` its text as read
    (line breaks inside it kept).  Complements the converted rows the way the CSV
    quarantine complements valid lines.
    """
    # Each tag carries its line number before it, between characters that XML forbids.
    mark = F.concat(F.lit("\x01"), F.col("line_no").cast("string"), F.lit("\x02<"))
    steps = _timesteps(lines.withColumn("text", F.replace("text", F.lit("<"), mark)), block_lines)
    tags = F.regexp_extract_all("rest", F.lit(r"\x01(\d+\x02<(?:vehicle|person)(?![^\s/>\x01])[^\x01]*)"), 1)
    found = steps.select("file.file", F.explode(tags).alias("tag")).select("file", F.split("tag", "\x02").alias("tag"))
    text = F.col("tag")[1]
    kind = F.when(text.startswith("<vehicle"), "vehicle").otherwise("person")
    bad = found.where(~text.rlike(f"^{_ELEMENT}"))
    return bad.select("file", F.col("tag")[0].cast("long").alias("line_no"), kind.alias("kind"), text.alias("text"))


def _fields_text(elements: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    a = _attributes(elements)
    n, v = F.col("_names"), F.col("_values")
    return a.select("file", *[_lookup(n, v, f).alias(f) for f in fields], F.col("time_text").alias("time"))


def _fields_typed(elements: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    text = _fields_text(elements, fields)
    out = []
    for f in fields:
        c = decode_entities(F.col(f))
        out.append(c.try_cast("double").alias(f) if f in NUMERIC_FIELDS else c.alias(f))
    return text.select("file", *out, decode_entities(F.col("time")).try_cast("double").alias("time"))


def trace_vehicles(lines: DataFrame, block_lines: int = BLOCK_LINES, elements: DataFrame | None = None) -> DataFrame:
    """Typed vehicle rows: ``(file, id, x, y, angle, speed, pos, lane, time)``."""
    el = trace_elements(lines, block_lines) if elements is None else elements
    return _fields_typed(el.where(F.col("kind") == "vehicle"), VEHICLE_FIELDS)


def trace_persons(lines: DataFrame, block_lines: int = BLOCK_LINES, elements: DataFrame | None = None) -> DataFrame:
    """Typed person rows: ``(file, id, x, y, angle, speed, pos, edge, time)``."""
    el = trace_elements(lines, block_lines) if elements is None else elements
    return _fields_typed(el.where(F.col("kind") == "person"), PERSON_FIELDS)


def trace_vehicles_text(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Vehicle rows with every field as the exact text between the quotes."""
    el = trace_elements(lines, block_lines)
    return _fields_text(el.where(F.col("kind") == "vehicle"), VEHICLE_FIELDS)


def trace_persons_text(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Person rows with every field as the exact text between the quotes."""
    el = trace_elements(lines, block_lines)
    return _fields_text(el.where(F.col("kind") == "person"), PERSON_FIELDS)


def trace_observations(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Vehicles and persons in one table: ``(kind, file, id, x, y, angle, speed, pos, place, time)``.

    ``place`` is the lane of a vehicle or the edge of a person.  One scan of the
    trace feeds both kinds.
    """
    return _observations(trace_elements(lines, block_lines))


def _observations(elements: DataFrame) -> DataFrame:
    el = _attributes(elements)
    n, v = F.col("_names"), F.col("_values")
    place = F.when(F.col("kind") == "vehicle", _lookup(n, v, "lane")).otherwise(_lookup(n, v, "edge"))
    cols = [F.col("kind"), F.col("file")]
    for f in ("id", "x", "y", "angle", "speed", "pos"):
        c = decode_entities(_lookup(n, v, f))
        cols.append(c.try_cast("double").alias(f) if f in NUMERIC_FIELDS else c.alias(f))
    cols.append(decode_entities(place).alias("place"))
    cols.append(decode_entities(F.col("time_text")).try_cast("double").alias("time"))
    return el.select(*cols)


def _counts() -> list[Column]:
    """Complete elements of a timestep by kind."""
    found = F.regexp_extract_all("rest", F.lit(_ELEMENT), 0)
    of_kind = lambda k: F.size(F.filter(found, lambda e: e.startswith(f"<{k}"))).cast("long")
    return [of_kind("vehicle").alias("n_vehicles"), of_kind("person").alias("n_persons")]


def trace_timesteps(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per timestep tag plus one per file for the text before the first.

    ``(file, time, n_vehicles, n_persons)``: counts of complete elements between the
    tag and the next timestep tag in the file; the row for the text before has a null time.
    """
    time = decode_entities(F.col("time_text")).try_cast("double")
    return _timesteps(lines, block_lines).select("file.file", time.alias("time"), *_counts())


def read_trace_files(spark: SparkSession, path: str) -> DataFrame:
    """XML trace files as ``(file.file, block, seq, rest, is_step, opening, time_text)``, one row per timestep.

    The scan splits large files (gzip files are read whole, as always) and shuffles
    nothing.  ``block`` is where a row's split starts and ``seq`` orders the rows of a
    file; ``rest`` is the text after ``<timestep``, up to the next one.
    """
    raw = spark.read.option("lineSep", "<timestep").text(path)
    # Ids rise along a split, and its start orders the splits of a file.
    place = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"))
    rows = raw.select(
        F.struct(F.col("_metadata.file_path").alias("file")).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        place.alias("seq"),
        F.col("value").alias("rest"),
    )
    # A file begins with '<?xml' or a tag, never with the rest of a timestep tag.
    return _headed(rows, F.lit(False))


def file_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Typed vehicle rows straight from trace files, as ``trace_vehicles`` gives them from lines."""
    el = _elements(read_trace_files(spark, path))
    return _fields_typed(el.where(F.col("kind") == "vehicle"), VEHICLE_FIELDS)


def file_persons(spark: SparkSession, path: str) -> DataFrame:
    """Typed person rows straight from trace files, as ``trace_persons`` gives them from lines."""
    el = _elements(read_trace_files(spark, path))
    return _fields_typed(el.where(F.col("kind") == "person"), PERSON_FIELDS)


def file_observations(steps: DataFrame) -> DataFrame:
    """Vehicles and persons of ``read_trace_files`` rows, as ``trace_observations`` gives them from lines."""
    return _observations(_elements(steps))


def file_endings(steps: DataFrame) -> DataFrame:
    """``(file, n_cut, finished)`` of every file in ``read_trace_files`` rows.

    ``n_cut`` counts vehicle and person tags that do not end in ``/>`` before the next
    tag or the end of the file; a simulation that stopped early also leaves no closing
    root tag, so the file is not ``finished``.
    """
    cut = F.regexp_count("rest", F.lit(r"<(?:vehicle|person)\s(?![^<]*/>)"))
    ended = F.contains("rest", F.lit("</fcd-export>"))
    return steps.groupBy("file.file").agg(F.sum(cut).alias("n_cut"), F.max(ended).alias("finished"))
