"""Quality rules whose limits follow the corpus.

Every document is measured with column expressions only.  The measures of each
language and source are summarised in quantile sketches: counts per
logarithmic bucket, which merge by adding, so that Spark's partial aggregation
builds them and a language's sketch is the sum of its sources'.  A document is
rejected when one of its rates lies far above what is usual for its language and
source, or when it fails one of the two fixed base rules.  What a source may call
usual is bounded by the other sources, so that a mostly bad one cannot pass itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscan.llm.exprs import let, words

#: The fixed base rules: fewest words, and the largest share (%) of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rates held against adaptive limits, each with the smallest spread that counts as unusual.
#: A rate is rejected above ``q75 + FENCE * max(q75 - q50, spread)`` of its group.
RATES = {"symbols": 0.05, "marks": 0.10, "dup_lines": 0.10, "repeats": 0.12}
FENCE = 4.0

#: A source's limit is at most this many times that of the other sources.  Symbols and marks
#: per word differ widely between good sources; the other two are shares of a whole.
BOUNDS = {"symbols": 4.0, "marks": 4.0, "dup_lines": 1.25, "repeats": 1.25}

#: A language's other sources count together with this many documents of all other sources.
PRIOR = 200

#: The other sources' limit weighs as much in a source's own as this many of its documents.
WEIGHT = 20

#: Relative width of a sketch bucket, and the smallest rate told apart from 0.
GAMMA = 1.05
SMALLEST = 0.001


def _repeat_words(w: Column) -> Column:
    """Words of ``w`` that lie in a 3-word window found twice or more."""

    def flagged(pairs: Column) -> Column:
        # pairs: (window hash, position) in order; equal neighbours are repeats.
        same = lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"])
        hits = F.transform(F.filter(pairs, same), lambda p: p["i"])
        # Each window covers 3 words, less where the next repeated window starts sooner.
        return let(
            F.sort_array(hits),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.size(h) - 2), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
        )

    def counted(grams: Column) -> Column:
        repeated = F.size(F.array_distinct(grams)) < F.size(grams)
        pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(repeated, let(pairs, flagged)).otherwise(F.lit(0))

    many = let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: let(windows(h), counted))
    return F.when(F.size(w) > 3, many).otherwise(F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts of one text (null counts as empty).

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (of ``#*$%&|<>``);
    ``n_marks`` (``!`` and ``?``); ``n_lines`` and ``n_dup_lines`` (lines with a word, and
    those equal to an earlier one); ``n_repeat_words`` (in repeated 3-word windows).
    """
    text = F.coalesce(text, F.lit(""))

    def lines(ls: Column) -> list[Column]:
        return [
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        ]

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
            let(
                F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                lambda ls: F.struct(*lines(ls)),
            ).alias("lines"),
            _repeat_words(w).alias("n_repeat_words"),
        )

    return let(words(text), counts)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the measures of every document's whole text."""
    m = docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("m"))
    return m.select("doc_id", "lang", "source", "m.*").select("*", "lines.*").drop("lines")


def _rates() -> dict[str, Column]:
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / per_word,
        "marks": F.col("n_marks") / per_word,
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeats": F.col("n_repeat_words") / per_word,
    }


def sketches(measured: DataFrame) -> DataFrame:
    """Mergeable quantile sketches: ``lang, source, rate, bucket, n``.

    Bucket ``b`` counts the values in ``(SMALLEST * GAMMA^(b-1), SMALLEST * GAMMA^b]``;
    bucket 0 those up to ``SMALLEST``.  Sketches merge by summing ``n``.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("rate"), v.alias("value")) for k, v in _rates().items()])
    bucket = F.greatest(F.lit(0), F.ceil(F.log(F.greatest(F.col("value"), F.lit(SMALLEST)) / SMALLEST) / F.log(F.lit(GAMMA))))
    return (
        measured.select("lang", "source", F.inline(pairs))
        .groupBy("lang", "source", "rate", bucket.cast("int").alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def _docs(sketch: Column) -> Column:
    return F.aggregate(sketch, F.lit(0.0), lambda total, e: total + e["n"])


def _times(sketch: Column, factor: Column) -> Column:
    return F.transform(sketch, lambda e: F.struct(e["bucket"].alias("bucket"), (e["n"] * factor).alias("n")))


def _worth(sketch: Column, docs: int) -> Column:
    """``sketch`` scaled to ``docs`` documents; an empty one stays empty."""
    factor = lambda s: F.when(_docs(s) > 0, docs / _docs(s)).otherwise(0.0)
    return let(sketch, lambda s: let(factor(s), lambda f: _times(s, f)))


def _highest(sketch: Column, spread: Column) -> Column:
    """The highest accepted value by a sketch: an array of ``bucket, n``, in any order.

    Buckets may occur several times, also with negative counts that take documents out.
    Without documents, 0 counts as usual.
    """

    def at(s: Column, docs: Column, q: float) -> Column:
        # Negative counts sort first in their bucket, so that no sum within it is too high.
        def step(acc: Column, e: Column) -> Column:
            upto = acc["upto"] + e["n"]
            bucket = F.coalesce(acc["bucket"], F.when(upto >= q * docs, e["bucket"]))
            return F.struct(upto.alias("upto"), bucket.alias("bucket"))

        first = F.struct(F.lit(0.0).alias("upto"), F.lit(None).cast("int").alias("bucket"))
        bucket = F.aggregate(s, first, step, lambda acc: acc["bucket"])
        return F.when((docs > 0) & (bucket > 0), SMALLEST * F.pow(F.lit(GAMMA), bucket)).otherwise(0.0)

    both = lambda s, docs: F.struct(at(s, docs, 0.5).alias("q50"), at(s, docs, 0.75).alias("q75"))
    quartiles = let(F.sort_array(sketch), lambda s: let(_docs(s), lambda docs: both(s, docs)))
    return let(quartiles, lambda q: q["q75"] + FENCE * F.greatest(q["q75"] - q["q50"], spread))


def limits(sketch: DataFrame) -> DataFrame:
    """One row per language and source with the highest accepted value of each rate.

    It is the mean of the source's own limit, weighted by its documents, and that of the
    other sources, so that a source gains its own standard gradually as it grows.
    """

    def merged(by: list[str], name: str) -> DataFrame:
        entries = F.collect_list(F.struct("bucket", F.col("n").cast("double").alias("n")))
        return sketch.groupBy(*by, "rate", "bucket").agg(F.sum("n").alias("n")).groupBy(*by, "rate").agg(entries.alias(name))

    lang = merged(["lang"], "same").withColumnsRenamed({"lang": "l", "rate": "r"})
    both = merged(["lang", "source"], "own").join(lang, F.col("lang").eqNullSafe(F.col("l")) & (F.col("rate") == F.col("r")))
    both = both.join(merged([], "every"), "rate")
    left_out = _times(F.col("own"), F.lit(-1.0))
    others = F.concat(F.concat("same", left_out), _worth(F.concat("every", left_out), PRIOR))

    def of_rate(values: dict[str, float]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("rate"))

    def blended(other: Column) -> Column:
        own = F.least(_highest(F.col("own"), of_rate(RATES)), of_rate(BOUNDS) * other)
        return let(_docs(F.col("own")), lambda n: other + (own - other) * n / (n + WEIGHT))

    found = both.select("lang", "source", "rate", let(_highest(others, of_rate(RATES)), blended).alias("highest"))
    return found.groupBy("lang", "source").agg(*[F.max(F.when(F.col("rate") == k, F.col("highest"))).alias(f"max_{k}") for k in RATES])


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    Ties count as accepted: a rate equal to its limit passes.  Null languages and
    sources are groups of their own.  An empty table gives an empty result.
    """
    limit = limits(sketches(measured))
    limit = limit.withColumnsRenamed({"lang": "lim_lang", "source": "lim_source"})
    joined = measured.join(
        limit, F.col("lang").eqNullSafe(F.col("lim_lang")) & F.col("source").eqNullSafe(F.col("lim_source")), "left"
    )
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name, rate in _rates().items():
        usual = usual & (rate <= F.col(f"max_{name}"))
    return joined.withColumn("base_failed", base).withColumn("kept", ~base & usual).drop(*limit.columns)
