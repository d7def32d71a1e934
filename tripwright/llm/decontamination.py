"""Find benchmark passages inside documents: an exact containment join with prefix filtering.

A benchmark item stands for its windows of consecutive words.  A document can only hold a
window if it holds the window's rarest word shingle, so that shingle alone is looked up: one
necessary prefix token for each window.  A match fixes where the window would start; it must
fit between the ends of the document, and then its words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.session import cut_lineage

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BROADCAST_BYTES = 64 << 20
BROADCAST_KEYS = 1_000_000


def word_list(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of ASCII letters and digits and of all non-ASCII characters."""
    # lower() also maps other letters, so only texts that are all ASCII may take that faster way.
    lower = F.when(F.octet_length(text) > F.length(text), F.translate(text, CAPITALS, CAPITALS.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), WORD_BREAKS), "")


def text_key(text: Column) -> Column:
    """Digest that stands for a text, so that copies share one result."""
    return F.unhex(F.md5(text.cast("binary")))


def _shingle(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(size)))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window_words: int, shingle_words: int) -> DataFrame:
    """Each distinct window once: its words, the items that hold it, and its rarest shingle and where that is.

    Rarity is the number of distinct windows that hold a shingle.  An item with fewer words
    than a window is one window; an item without words has none.
    """
    words = items.select(F.col(id_col).alias("item"), word_list(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window_words))
    starts = words.select("item", "words", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    windows = starts.groupBy(F.slice("words", F.col("start"), length).alias("window")).agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = cut_lineage(windows.withColumn("size", F.least(F.size("window"), F.lit(shingle_words))))
    parts = [
        windows.where(F.col("size") == k)
        .select("*", F.explode(F.sequence(F.lit(0), F.size("window") - k)).alias("offset"))
        .withColumn("shingle", _shingle("window", F.col("offset"), k))
        for k in range(1, shingle_words + 1)
    ]
    shingles = parts[0]
    for part in parts[1:]:
        shingles = shingles.unionByName(part)
    known = shingles.groupBy("size", "shingle").agg(F.count(F.lit(1)).alias("holders"))
    ranked = shingles.join(known, ["size", "shingle"])
    first = F.min(F.struct("holders", "shingle", "offset")).alias("rarest")
    return ranked.groupBy("window", "items", "size").agg(first).select("window", "items", "size", "rarest.shingle", "rarest.offset")


def benchmark_hits(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = 10, shingle_words: int = 3
) -> DataFrame:
    """Every occurrence of a benchmark window: (text_key, start, length, items), positions in words from 0.

    The windows are broadcast in blocks of at most about ``BROADCAST_BYTES``, so a benchmark
    of any size is matched in full without moving a document.  Copies of a text give repeated
    rows.  Null and empty texts have no words and give no rows.
    """
    windows = cut_lineage(benchmark_windows(items, item_id, item_text, window_words, shingle_words))
    weight = F.octet_length(F.concat_ws(" ", "window")) + 16 * F.size("items") + 100
    kinds = windows.groupBy("size").agg(F.sum(weight).alias("bytes")).collect()
    words = docs.select(text_key(F.col(text_col)).alias("text_key"), word_list(F.col(text_col)).alias("words"))
    found = None
    for kind in sorted(kinds):
        blocks = -(-kind["bytes"] // BROADCAST_BYTES)
        # The outer form keeps Spark from inferring a filter that splits every text once more.
        at = words.select("text_key", "words", F.explode_outer(F.sequence(F.lit(0), F.size("words") - kind["size"])).alias("at"))
        at = at.withColumn("shingle", _shingle("words", F.col("at"), kind["size"]))
        for block in range(blocks):
            part = windows.where((F.col("size") == kind["size"]) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
            start = F.col("at") - F.col("offset")
            fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
            same = F.slice("words", F.when(fits, start + 1).otherwise(1), F.size("window")) == F.col("window")
            hits = at.join(F.broadcast(part), "shingle").where(fits & same).select("text_key", start.alias("start"), F.size("window").alias("length"), "items")
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return words.where("false").select("text_key", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array(F.lit(None).cast(items.schema[item_id].dataType)).alias("items"))
    return found


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_hit, items).

    ``n_hit`` counts the words inside any occurrence of a benchmark window, each once, and
    ``items`` lists the ids of the items with such windows in ascending order; items with a
    null id count as hits but are not listed.  Null and empty texts have no words.  Repeated
    or null document ids keep their rows, and other columns are not read.
    """
    hits = benchmark_hits(docs, items, text_col, **settings)
    spans = hits.groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda sofar, span: F.struct(
            (sofar["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], sofar["upto"]))).alias("words"),
            F.greatest(sofar["upto"], span["end"]).alias("upto"),
        ),
        lambda sofar: sofar["words"],
    )
    texts = spans.select("text_key", covered.alias("n_hit"), "items")
    rows = docs.select(F.col(id_col).alias("id"), F.size(word_list(F.col(text_col))).alias("n_words"), text_key(F.col(text_col)).alias("text_key"))
    none = F.array().cast(texts.schema["items"].dataType)
    return rows.join(texts, "text_key", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("bigint"), F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no benchmark window.

    Null and empty texts stay.
    """
    key = "text key of benchmark hits"
    bad = cut_lineage(benchmark_hits(docs, items, text_col, **settings).select(F.col("text_key").alias(key)).distinct())
    if bad.count() <= BROADCAST_KEYS:
        bad = F.broadcast(bad)
    return docs.join(bad, text_key(docs[text_col]) == bad[key], "left_anti")
