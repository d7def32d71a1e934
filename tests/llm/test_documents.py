"""Operators on documents against brute-force versions, over small and odd rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripwright.llm import decontamination, quality_classifier, quality_rules, sharding, simhash
from tripwright.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row` string, id string"
WORDS = "the of and harbour winter lantern bridge quietly seven stone river märz 你好 ferry, rope. tide sail north keel".split(" ")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (1, 3, 9, 60, 200, 5000)]
    near = [base[4] + " extra", base[5].replace("rope.", "rope!", 3), base[4]]
    return [None, "", " \n\t ", "a", "A a", *base, *near, base[3].upper(), base[3] + "\n" + base[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, "web", 1, "x", "y") for k, t in enumerate(texts)]
    rows += [rows[7], rows[7], (None, texts[8], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_simhash(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for r, g in zip(rows, group):
        if r["doc_id"] is not None:
            least[g] = min(least.get(g, r["doc_id"]), r["doc_id"])
    want = sorted((str(r["doc_id"]), p, least[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), r["component_id"]) for r in got) == want
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(-(1 << 63), 1 << 63, 300, dtype=np.int64)
    b = a.copy()
    for k in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b[k] ^= np.int64(np.uint64(1 << int(bit)).astype(np.int64))
    keys = [[set() for _ in a] for _ in range(2)]
    for side, prints in enumerate((a, b)):
        for row, key in zip(*simhash.shared_keys(prints, 4, 5)):
            keys[side][row].add(int(key))
    assert all(x & y for x, y in zip(*keys))


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {k: 0 for k in range(1, 201)} | {501: 500}


def test_contamination(spark, docs, no_docs, texts):
    passage = texts[8].split()
    items = [(1, " ".join(passage[20:45])), (2, "harbour777 nowhere"), (3, None), (4, ""), (5, texts[7]), (None, texts[6]), (1, " ".join(passage[20:45]))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        return "".join(c if c.isalnum() or c > "\x7f" else " " for c in lower).split(" ")

    def clean(text):
        return [w for w in words(text) if w]

    want = []
    for r in docs.collect():
        own, hit, found = clean(r["text"]), set(), set()
        for item, text in items:
            item_words = clean(text)
            size = min(10, len(item_words))
            windows = {tuple(item_words[k : k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {item} - {None}
        want.append((str(r["doc_id"]), len(own), len(hit), sorted(found)))
    got = decontamination.contamination(docs, bench).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(want)
    assert any(w[2] for w in want)
    assert decontamination.drop_contaminated(docs, bench).count() == sum(not w[2] for w in want)
    assert decontamination.contamination(no_docs, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_quality_measures():
    def plain(text):
        words = text.split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)

    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "ab", "|"]) for _ in range(rng.randrange(60)))
        assert quality_rules.measure(text.encode()) == plain(text)
    assert quality_rules.measure(None) == (0, 0, 0, 0, 0)


def test_quality_limits_adapt_to_their_source(spark, docs, no_docs):
    rng = random.Random(8)
    rows = [(k, prose(rng, 120), "en", "prose") for k in range(60)]
    rows += [(100 + k, "| ".join(prose(rng, 120).split(" ")), "en", "tables") for k in range(60)]
    rows += [(200, "| ".join(prose(rng, 120).split(" ")), "en", "prose"), (201, "too short", "en", "prose")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    measured = quality_rules._measured(made, made["doc_id"])
    judged = quality_rules.judge(measured, quality_rules.adaptive_limits(measured)).collect()
    assert {r["row"] for r in judged if not r["kept"]} == {200, 201}
    assert quality_rules.quality_verdicts(docs).count() == docs.count()
    assert quality_rules.quality_verdicts(no_docs).count() == quality_rules.keep_good_documents(no_docs).count() == 0
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_texts_are_measured_once_for_the_verdicts(docs, capsys):
    quality_rules.keep_good_documents(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_a_source_is_judged_alike_at_any_size(spark):
    # Made-up texts: in each language, one source is full of table marks and the other is prose.
    rng = random.Random(9)
    good = prose(rng, 60)
    poor = good.replace(" ", "| ")
    rows = [(lang, source, text) for lang, n in (("a", 60), ("b", 490), ("c", 510)) for source, text, k in (("prose", good, 2000), ("tables", poor, n)) for _ in range(k)]
    made = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id bigint, lang string, source string, text string")
    kept = quality_rules.quality_verdicts(made).join(made, "doc_id").groupBy("lang", "source").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    assert len(kept) == 6 and {r["share"] for r in kept} == {1.0}


def test_quality_classifier_on_unseen_documents(spark, no_docs, docs):
    rng = random.Random(2)
    junk = ["zxq", "buy", "$$$", "click", "free"]
    rows = [(k, prose(rng, 50) if k % 2 else " ".join(rng.choice(junk) + str(rng.randrange(50)) for _ in range(50))) for k in range(300)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    model = quality_classifier.train(made, labels)
    scores = {r["doc_id"]: r["s"] for r in made.select("doc_id", model.score(made["text"]).alias("s")).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 2 == 1) for k in range(200, 300)]) >= 0.95
    assert all(0 <= r["s"] <= 1 for r in docs.select(model.score(docs["text"]).alias("s")).collect())
    blank = quality_classifier.train(no_docs, labels.limit(0))
    assert {r["s"] for r in docs.select(blank.score(docs["text"]).alias("s")).collect()} == {0.5}


def test_shards(spark, docs, no_docs):
    tree = sharding.even_tree(24)
    grown = sharding.with_new_region(tree)
    many = spark.range(20000).selectExpr("id AS doc_id", "if(id % 3 = 0, null, 'same') AS text")
    rows = sharding.shard_documents(many, tree, grown).collect()
    sizes = np.bincount([r["shard"] for r in rows], minlength=24)
    assert sizes.min() > 650 and sizes.max() < 1020
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {24}
    for shard in range(24):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))
    assert sharding.shard_documents(docs, tree, grown).count() == docs.count()
    assert sharding.shard_documents(no_docs, tree, grown).count() == 0


def test_rows_move_only_into_the_region_rack_and_shard_that_gained_weight(spark):
    tree = sharding.even_tree(12, racks=3, shards_per_rack=2)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in tree]
    moved = sharding.place(sharding.place(spark.range(5000), "id", tree, "a"), "id", heavier, "b").where("a != b").collect()
    # The first region holds shards 0 to 5, its last rack 4 and 5.
    assert {r["b"] for r in moved if r["a"] > 5} == {0, 1, 2, 3, 4, 5}
    assert {r["b"] for r in moved if r["a"] < 4} == {4, 5}
    assert {r["b"] for r in moved if r["a"] in (4, 5)} == {5}
