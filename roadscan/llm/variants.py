"""Spelling variants: words of a corpus that differ in one letter, led by the most frequent form.

The words form two tries, one read forwards and one backwards.  A node of either is
numbered by a hash of the letters on its way, each with its depth, so every task gives it
the same number without a shared table.  Leaving out a letter of a word, or looking between two of its
letters, leaves a pair of nodes: the prefix before and the suffix after.  Words near
each other share such a pair, and the pairs are joined as integers:

* words that both skip the letter at the pair differ in that letter;
* a word that skips a letter at the pair, and one that is split there, differ in an
  inserted letter.

A prefix and a suffix leave room for one letter only, so a pair never has more words than
the alphabet has letters (and one more), however frequent its words are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadscan.plans.workspace import fresh_path, materialize

#: Code points of the shortest word, and occurrences of the rarest.
MIN_LENGTH = 6
MIN_COUNT = 5

#: A word is a variant of a near one that is at least so many times as frequent.
RATIO = 5

#: Every form is RATIO times as frequent as its variant, so chains of forms in counts of
#: 64 bits are shorter than 32, and each doubling follows them twice as far.
DOUBLINGS = 5

_NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters of every text, A-Z in lower case; null texts have none."""
    found = docs.select("doc_id", F.explode(F.split("text", _NOT_LETTERS)).alias("word")).where("word <> ''")
    return found.select("doc_id", F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word"))


def count(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words (``word``) long and frequent enough to be grouped."""
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def near(counts: DataFrame) -> DataFrame:
    """``id, other, other_n``: both directions of every pair one letter apart in ``counts``.

    ``counts`` (``id, word, n``) has to be a written table, so that ids stay the same.
    """
    # One row per letter, and one for the place after the last; so a word of any length
    # only takes memory for its text.
    letters = counts.select("id", F.posexplode(F.concat(F.split("word", ""), F.array(F.lit("")))).alias("at", "letter"))
    order = Window.partitionBy("id").orderBy("at")
    size = F.count("*").over(Window.partitionBy("id")) - 1
    letters = letters.withColumn("left", size - F.col("at")).withColumn("last", F.col("letter") != F.lead("letter").over(order))
    mark = lambda depth: F.when(F.col("left") > 0, F.xxhash64(depth, "letter")).otherwise(F.lit(0).cast("long"))
    letters = letters.withColumns({"down": mark("at"), "up": mark("left")})
    before = F.coalesce(F.bit_xor("down").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
    onward = F.bit_xor("up").over(Window.partitionBy("id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0))
    nodes = letters.select("id", "left", "last", before.alias("prefix"), onward.alias("onward"), onward.bitwiseXOR(F.col("up")).alias("after"))

    # Of a run of equal letters only the last is taken out, as all leave the same word.
    no = F.lit(False)
    split = F.struct(F.col("onward").alias("suffix"), no.alias("skips"), no.alias("last"))
    skip = F.struct(F.col("after").alias("suffix"), F.lit(True).alias("skips"), "last")
    pairs = nodes.select("id", "prefix", F.inline(F.when(F.col("left") > 0, F.array(split, skip)).otherwise(F.array(split))))
    groups = pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "skips", "last")).alias("m"))
    both = groups.where(F.size("m") > 1).select(F.explode("m").alias("x"), "m").select("x", F.explode("m").alias("y"))
    replaced = F.col("x.skips") & F.col("y.skips") & (F.col("x.id") != F.col("y.id"))
    inserted = (F.col("x.last") & ~F.col("y.skips")) | (~F.col("x.skips") & F.col("y.last"))
    found = both.where(replaced | inserted).select("x.id", F.col("y.id").alias("other_id"))

    # Node numbers are 64-bit hashes; the words themselves rule out an accidental match.
    others = counts.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = found.join(counts.select("id", "word"), "id").join(others, "other_id")
    return found.where(F.levenshtein("word", "other", 1) == 1).select("id", "other", "other_n")


def group(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``counts`` (``word, n``).

    ``form`` is the most frequent near word (of ties the first by code points) if it is
    at least ``ratio`` times as frequent as the word, else null; ``root`` follows the
    forms to the last one.  An empty table gives an empty one.
    """
    spark = counts.sparkSession
    counts = materialize(counts.withColumn("id", F.monotonically_increasing_id()), fresh_path(spark, "words"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    around = near(counts).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = -F.col("best.rank") >= ratio * F.col("n")
    words = counts.join(around, "id", "left").select(
        "word",
        F.when(led, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(led, -F.col("best.rank")).alias("form_n"),
    )
    words = materialize(words, fresh_path(spark, "forms"))
    jumps = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        onward = jumps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumps = jumps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        jumps = materialize(jumps, fresh_path(spark, "roots"))
    return words.join(jumps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
