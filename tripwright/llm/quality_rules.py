"""Quality rules whose cutoffs adapt to each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures are kept for each
language and source.  The quartiles of a source are blended with those of its language, and
these with those of the whole corpus, by weights that grow smoothly with the number of
documents.  A document fails when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.session import cut_lineage, ship_package

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BROADCAST_GROUPS = 100_000
#: Each adaptive rule: its value, and the least half-width that counts as far.
RULES = {
    "letters_per_word": (F.try_divide, "word_chars", "n_words", 1.5),
    "symbols_per_character": (F.try_divide, "n_symbols", "word_chars", 0.05),
    "repeated_share": (F.try_divide, "n_repeat_words", "n_words", 0.3),
    "duplicate_lines_per_word": (F.try_divide, "n_dup_lines", "n_words", 0.02),
}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words that lie in a window of words found twice or more in the list."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    n = len(words) - window + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[k : k + n]
        mixed ^= mixed >> np.uint64(29)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found, inside = np.isin(mixed, np.unique(twice)), np.zeros(len(words), dtype=bool)
    for k in range(window):
        inside[k : k + n] |= found
    return int(inside.sum())


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines seen before, and words in repeated three-word windows.

    Words are separated by ASCII white space; a null text has none.
    """
    text = text or b""
    words = text.split()
    if not words:
        return 0, 0, 0, 0, 0
    blanks = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(text.decode("utf-8", "replace")) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words)


def measures(text: Column) -> Column:
    """Struct column with the measures of a text column.

    Spark would measure each text once more for a filter on the result, in further Python
    workers.  It does not repeat a function that is marked as nondeterministic.
    """

    @F.pandas_udf(MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return of.asNondeterministic()(text.cast("binary"))


def base_failed(m: str) -> Column:
    """True for texts of fewer than 50 words and those of which over half is repeated."""
    return (F.col(f"{m}.n_words") < MIN_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{m}.n_words"))


def _values(m: str) -> dict[str, Column]:
    return {name: divide(F.col(f"{m}.{a}").cast("double"), F.col(f"{m}.{b}")) for name, (divide, a, b, _) in RULES.items()}


def adaptive_limits(measured: DataFrame, prior_docs: float = 10, reach: float = 3.0) -> DataFrame:
    """Lower and upper limits of each rule for every (lang, source) in ``measured``.

    ``measured`` has the columns lang, source and m (the measures).  Limits lie ``reach``
    times the spread of the middle half beyond its ends.  Only documents that pass the base
    rules count.  The quartiles of a language weigh as much as ``prior_docs`` documents of a
    source, and those of the corpus as much as so many of a language; no size switches from
    one to the other.  A null language or source is a group like any other.
    """
    values = measured.select("lang", "source", *(F.when(~base_failed("m"), v).alias(k) for k, v in _values("m").items()))
    own = cut_lineage(values.groupBy("lang", "source").agg(F.count("letters_per_word").alias("docs"), *(F.kll_sketch_agg_double(k).alias(k) for k in RULES)))
    merged = [F.sum("docs").alias("docs"), *(F.kll_merge_agg_double(k).alias(k) for k in RULES)]
    by_lang, whole = own.groupBy("lang").agg(*merged), own.agg(*merged)

    def quartiles(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
        ends = [F.kll_sketch_get_quantile_double(k, F.lit(q)).alias(f"{k}_{end}") for k in RULES for end, q in (("low", 0.25), ("high", 0.75))]
        return sketches.select(*keys, F.when(F.col("docs") > 0, F.struct(F.col("docs"), *ends)).alias(name))

    def blended(end: str) -> Column:
        value = F.col(f"corpus_wide.{end}")
        for name in ("lang_wide", "own"):
            weight = F.col(f"{name}.docs") / (F.col(f"{name}.docs") + prior_docs)
            value = F.coalesce(weight * F.col(f"{name}.{end}") + (1 - weight) * value, value)
        return value

    def limits(rule: str, least: float) -> list[Column]:
        low, high = blended(f"{rule}_low"), blended(f"{rule}_high")
        far = F.greatest(reach * (high - low), F.lit(least))
        return [(low - far).alias(f"{rule}_min"), (high + far).alias(f"{rule}_max")]

    a, b, c = quartiles(own, ["lang", "source"], "own"), quartiles(by_lang, ["lang"], "lang_wide"), quartiles(whole, [], "corpus_wide")
    joined = a.join(b.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left").join(F.broadcast(c), how="left")
    return joined.select("lang", "source", F.struct(*(c for rule, (*_, least) in RULES.items() for c in limits(rule, least))).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with two more columns: base_failed, and kept (passes every base and adaptive rule)."""
    limits = cut_lineage(limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits"))
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    kept = ~F.col("base_failed")
    for rule, value in _values("m").items():
        kept &= F.coalesce(value.between(F.col(f"limits.{rule}_min"), F.col(f"limits.{rule}_max")), F.lit(True))
    return joined.withColumn("base_failed", base_failed("m")).withColumn("kept", kept).drop("limit_lang", "limit_source", "limits")


def _measured(docs: DataFrame, keep: Column) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(keep.alias("row"), docs["lang"], docs["source"], measures(docs["text"]).alias("m"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: (id, the measures, base_failed, kept).

    ``docs`` has text, lang and source.  Null and empty texts have no words and fail.
    Repeated rows and null ids are kept; other columns are not read.
    """
    measured = cut_lineage(_measured(docs, docs[id_col]))
    return judge(measured, adaptive_limits(measured)).select(F.col("row").alias(id_col), "m.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, unchanged.

    Texts are read twice, for the limits and for the verdicts, but never shuffled.
    """
    limits = adaptive_limits(_measured(docs, F.lit(None)))
    return judge(_measured(docs, F.struct("*")), limits).where("kept").select("row.*")
