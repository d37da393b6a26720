"""The corpus operators against brute-force readings of small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadscan.llm import fixity, jaccard, mixing, phrases, quality, secrets, sharding, substrings, tokenfiles, tokens
from roadscan.plans.workspace import fresh_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_links_match_all_pairs(docs, no_docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard.link_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert got[2][1] == 0 and got[8][1] == 7
    assert jaccard.link_documents(no_docs).count() == 0


def test_repeated_strings_match_brute_force(docs, no_docs, rows):
    first, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        expected[i] = (len(data), sum(gone), bytes(x for x, g in zip(data, gone) if not g))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in substrings.remove_repeats(docs).collect()}
    assert got == expected and sum(e[1] for e in expected.values()) > 1000
    assert substrings.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_passages_match_brute_force(spark, docs, rows, monkeypatch, block_bytes):
    # The smaller number takes several passes; the repeated rows have to stay in both.
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    passage = rows[10][1].split()[75:95]
    items = [(1, " ".join(passage)), (2, "one two"), (3, None), (2, "never there at all"), (4, " ".join(passage[7::-1])), (5, "two x one")]
    docs = docs.unionByName(docs.where("doc_id in (7, 10)"))
    docs = docs.unionByName(spark.createDataFrame([(50, "two one", None, None), (51, "two", None, None), (52, "one " + "x " * 4 + "two", None, None)], docs.schema))
    text = {i: t for i, t, *_ in rows} | {50: "two one", 51: "two", 52: "one x x x x two"}
    found = phrases.search(phrases.build_index(docs.repartition(1)), spark.createDataFrame(items, "item_id long, text string"), reach=3)
    count = Counter(w for i, t in [*text.items(), (7, text[7]), (10, text[10])] for w in words(t))
    ids = []
    for r in phrases.summary(found).collect():
        w, hit, names, near = words(text[r["doc_id"]]), set(), set(), set()
        for item, t in items:
            p = words(t)
            for k in range(max(1, len(p) - 12) if p else 0):
                part = p[k : k + 13]
                for s in range(len(w) - len(part) + 1):
                    if w[s : s + len(part)] == part:
                        hit |= set(range(s, s + len(part)))
                        names.add(item)
                rarest = min(part, key=lambda x: count[x])
                if any(c == rarest and set(part) <= set(w[max(0, s - 3) : s + 4]) for s, c in enumerate(w)):
                    near.add(item)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["n_near"]) == (len(w), len(hit), len(names), len(near))
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(w))
        ids.append(r["doc_id"])
    assert sorted(ids) == sorted([*text, 7, 10])


def test_quality_measures(docs, no_docs, rows):
    for r in quality.judge(quality.measure(docs)).collect():
        w = WORD.findall(rows[r["doc_id"]][1] or "")
        windows = defaultdict(list)
        for k in range(len(w) - 2):
            windows[tuple(w[k : k + 3])].append(k)
        covered = {k + d for at in windows.values() if len(at) > 1 for k in at for d in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), len(covered))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r["kept"] and r["base_failed"])
    assert quality.judge(quality.measure(no_docs)).count() == 0


def _measured(spark, sources):
    """Made-up measures: ``source: (documents, share of them that stand out, symbols, repeated lines)`` of 100 each."""
    rows = [
        (k * 10000 + i, "en", name, 100, *((symbols, lines) if i < share * n else (0, 0)), 100, 0, 0)
        for k, (name, (n, share, symbols, lines)) in enumerate(sources.items())
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, n_symbols long, n_dup_lines long, n_lines long, n_marks long, n_repeat_words long")


def test_bad_source_does_not_set_its_own_limits(spark):
    good = {"a": (500, 0, 0, 0), "b": (500, 0, 0, 0)}
    for junk in ((290, 0), (0, 60)):
        for others in (good, {}):
            out = quality.judge(_measured(spark, others | {"bad": (400, 0.3, *junk)})).where("not kept").collect()
            assert len(out) == 120 and all(r["source"] == "bad" and r["n_symbols"] + r["n_dup_lines"] > 0 for r in out)


def test_small_source_keeps_its_usual_documents(spark):
    # Every document of the small sources has many symbols.
    sources = {"plain": (2000, 0, 0, 0), "few": (60, 1, 40, 0), "more": (199, 1, 40, 0), "most": (200, 1, 40, 0)}
    assert quality.judge(_measured(spark, sources)).where("not kept").count() == 0


def test_secrets_scan_only_what_is_new(spark, docs, rows):
    ledger = fresh_path(spark, "ledger")
    got = {r["doc_id"]: r["spans"] for r in secrets.summary(secrets.scan(docs, ledger)).collect()}
    assert got[17] == "assign:0:18,access:19:37,hex:38:78" and got[18] == "" and got[4] == ""
    before = spark.read.parquet(ledger).count()
    more = docs.unionByName(spark.createDataFrame([(99, "secret: 123456789", None, None)], docs.schema))
    again = {r["doc_id"]: r["spans"] for r in secrets.summary(secrets.scan(more, ledger, known=True)).collect()}
    assert again == got | {99: "assign:0:17"} and spark.read.parquet(ledger).count() == before + len(secrets.RULES)


def test_changed_rule_runs_alone_and_withdraws_its_findings(spark):
    # Made-up credentials.
    docs = spark.createDataFrame([(1, "secret: 123456789 AKIA" + "Z" * 14, "own", "own")], "doc_id long, text string, spans string, blob string")
    ledger = fresh_path(spark, "ledger")
    first = secrets.scan(docs, ledger).collect()
    assert [s.kind for s in first[0].spans] == ["assign", "access"] and first[0].blob == "own"
    rules = (replace(secrets.RULES[0], version=2, pattern="(never)(there)"), *secrets.RULES[1:])
    (again,) = secrets.scan(docs, ledger, rules, known=True).collect()
    assert [s.kind for s in again.spans] == ["access"]
    assert Counter(r.rule for r in spark.read.parquet(ledger).collect()) == {"assign@1": 1, "assign@2": 1, "access@1": 1, "hex@1": 1}
    assert secrets.scan(docs.limit(0), fresh_path(spark, "ledger")).count() == 0


def test_extra_columns_come_back_unchanged(spark):
    names = ["copies", "shard", "before", "part", "spans", "blob", "link", "size"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("s").alias("source"), *[F.lit(n).alias(n) for n in names])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.where("copies = 'copies' and size = 'size'").count() == 40
    nodes = docs.drop("size", "link", "shard").withColumns({"size": F.lit(5), "link": F.lit(None).cast("long")})
    placed = sharding.assign(nodes, shards=4)
    assert placed.where("before = 'before' and part = 'part' and copies = 'copies'").count() == 40


def test_one_row_stays_of_repeated_and_equal_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in jaccard.keep_first(docs).collect()) == [1, 3]


def test_counts_are_added_in_levels(spark, docs, monkeypatch):
    want = {tuple(r) for r in jaccard.link_documents(docs).collect()}
    monkeypatch.setattr(jaccard, "TABLES", 2)
    assert {tuple(r) for r in jaccard.link_documents(docs.repartition(9)).collect()} == want


def test_mix_meets_targets(spark, no_docs):
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") % 97).alias("size"))
    got = mixing.copies(sizes).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert all(abs(taken[s] - t) <= 97 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r["size"] for r in got)) < 1e-3
    assert mixing.copies(mixing.sized(no_docs)).count() == 0


def test_shards_are_even_and_gapless(spark, docs, no_docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 400).cast("int")).alias("text"))
    slots, load = defaultdict(list), Counter()
    for r in sharding.shard(many).collect():
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) < 1.05 * min(load.values())
    assert sharding.shard(docs).count() == docs.count() and sharding.shard(no_docs).count() == 0


def test_equal_texts_share_as_few_shards_as_hold_them(spark):
    # A third of all rows has one text, 40% are pairs, and the rest is single; rows are equally long.
    n = F.col("id")
    key = F.when(n < 4000, 0).when(n < 8800, 1 + F.floor(n / 2)).otherwise(n + 1)
    copies = spark.range(12000).select(n.alias("doc_id"), F.lpad(key.cast("string"), 92, "x").alias("text"))
    homes, load = defaultdict(set), Counter()
    for r in sharding.assign(sharding.text_nodes(copies)).collect():
        homes[r["link"]].add(r["shard"])
        load[r["shard"]] += r["size"]
    assert Counter(map(len, homes.values())) == {1: len(homes) - 1, 8: 1}
    assert len(load) == 24 and max(load.values()) < 1.02 * min(load.values())


def test_pairs_stay_whole_when_every_document_has_a_copy(spark):
    pairs = spark.range(12000).select(F.col("id").alias("doc_id"), F.lpad(F.floor(F.col("id") / 2).cast("string"), 92, "x").alias("text"))
    homes, load = defaultdict(set), Counter()
    for r in sharding.assign(sharding.text_nodes(pairs)).collect():
        homes[r["link"]].add(r["shard"])
        load[r["shard"]] += r["size"]
    assert len(homes) == 6000 and all(len(s) == 1 for s in homes.values())
    assert max(load.values()) < 1.02 * min(load.values())


def test_token_codes_round_trip():
    pick = np.random.default_rng(2)
    for ids in ([], [0] * 3000, pick.integers(0, 50000, 5000), [1 << 63, 5, (1 << 60) - 1, 1 << 60] * 400):
        ids = np.array(ids, np.uint64)
        words, blocks, large = tokenfiles.encode(ids)
        assert (tokenfiles.decode(words, large) == ids).all() and len(blocks) == -(-len(ids) // tokenfiles.BLOCK)


def test_audit_finds_each_fault(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat(F.lit("ab"), F.col("id").cast("int") * 9).alias("html"))
    # Made-up damage: one changed page and a missing last one.
    worse = pages.where("page_id < 299").withColumn("html", F.when(F.col("page_id") == 40, F.translate("html", "a", "c")).otherwise(F.col("html")))
    digests = [fixity.record_digests(fixity.warc_records(p)) for p in (pages, worse)]
    assert {(r["page_id"], r["fault"]) for r in fixity.audit(*digests).collect()} == {(40, "altered"), (299, "missing")}
    assert fixity.audit(digests[0], digests[0]).count() == 0


def test_lost_and_longer_records_are_one_fault_each(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("ab"), F.lit(900)).alias("html"))
    pages = pages.unionByName(pages.where("page_id < 2"))
    # Made-up damage in the middle, which moves every later record.
    worse = pages.where("page_id <> 100").withColumn("html", F.when(F.col("page_id") == 200, F.concat("html", F.lit("!"))).otherwise(F.col("html")))
    worse = worse.unionByName(pages.where("page_id = 1").distinct())
    digests = [fixity.record_digests(fixity.warc_records(p)) for p in (pages, worse)]
    assert sorted((r["page_id"], r["fault"]) for r in fixity.audit(*digests).collect()) == [(1, "extra"), (100, "missing"), (200, "altered")]
    assert fixity.audit(*[d.limit(0) for d in digests]).count() == 0


def test_a_tile_may_go_on_in_the_next_batch():
    batches = [pa.record_batch({"tile": t, "node": n}) for t, n in (([5, 5, 2], [1, 2, 3]), ([], []), ([2], [4]), ([2, 9], [5, 6]))]
    got = [(set(t["tile"].tolist()), t["node"].tolist()) for t in jaccard._by_tile(batches)]
    assert got == [({5}, [1, 2]), ({2}, [3, 4, 5]), ({9}, [6])]


def test_hashing_short_texts_takes_little_memory(monkeypatch):
    # Spark's driver hashes the short benchmark texts itself.
    monkeypatch.setattr(tokens, "_powers", {})
    long, short = b"one two " * 40000, b"one two"
    want, _ = tokens.words([short])
    assert sum(p.nbytes for p in tokens._powers.values()) < 1 << 16
    assert tokens.words([long])[0].tolist() == want.tolist() * 40000
