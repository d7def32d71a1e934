"""Near-duplicate documents by SimHash fingerprints and fuzzy hashing with the Golay code.

Two fingerprints are linked when they differ in few bits.  Comparing all of them is out of
the question, so each gets a set of keys such that linked fingerprints share at least one:

* The 64 bits are cut into one more piece than the allowed differing bits, so at least one
  piece is equal in both.  It is part of the key as it is.
* The other bits hold two separate 23-bit segments, one of which differs in at most half of
  the allowed bits, two or fewer.  The binary Golay code turns such a segment into the
  indices of all codewords at most four bits away (one or six of them).  Any two segments
  at most two bits apart have such a codeword in common.

Fingerprints that share a key are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.components import connected_components
from tripwright.session import cut_lineage, ship_package

HASH_SEED = 42
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GOLAY_BITS, GOLAY_CHECK_BITS = 23, 11
SHINGLES_AT_ONCE = 1 << 16
BLOCK_ROWS = 2000


def simhash(text: bytes | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of the word shingles of a UTF-8 text, repeats included.

    Letters A-Z count as lower case; words are separated by ASCII white space.  A text with
    fewer words than a shingle is one shingle; without any word the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    first, last = starts[: len(words) - span].tolist(), ends[span:].tolist()
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(first), SHINGLES_AT_ONCE):
        part = [digest(line[a:b], HASH_SEED) for a, b in zip(first[k : k + SHINGLES_AT_ONCE], last[k : k + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Column of SimHash fingerprints (bigint) of a text column."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


@cache
def _near_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each Golay syndrome the differences (up to four bits) to its nearby codewords, and their number."""
    remainders = np.zeros(GOLAY_BITS, dtype=np.int64)
    for bit in range(GOLAY_BITS):
        r = 1 << bit
        for top in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
            if r >> top & 1:
                r ^= GOLAY_POLYNOMIAL << (top - GOLAY_CHECK_BITS)
        remainders[bit] = r
    near: list[list[int]] = [[] for _ in range(1 << GOLAY_CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(GOLAY_BITS), weight):
            near[int(np.bitwise_xor.reduce(remainders[list(bits)], initial=0))].append(sum(1 << b for b in bits))
    patterns = np.zeros((len(near), max(map(len, near))), dtype=np.int64)
    for s, found in enumerate(near):
        patterns[s, : len(found)] = found
    return patterns, np.array([len(found) for found in near])


@cache
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and of the high 11 bits; that of a segment is their exclusive or."""
    low, high = np.zeros(1 << 12, dtype=np.int64), np.zeros(1 << 11, dtype=np.int64)
    patterns, _ = _near_patterns()
    single = {int(p): s for s, row in enumerate(patterns) for p in row[:1] if int(p).bit_count() == 1}
    for table, base in ((low, 0), (high, 12)):
        for value in range(1, len(table)):
            bit = value.bit_length() - 1
            table[value] = table[value ^ (1 << bit)] ^ single[1 << (bit + base)]
    return low, high


def codeword_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all Golay codewords within four bits of each 23-bit segment.

    Returns the row number and the 12-bit index of each match, as two flat arrays.
    """
    low, high = _syndromes()
    patterns, counts = _near_patterns()
    syndrome = low[segments & 0xFFF] ^ high[segments >> 12]
    number = counts[syndrome]
    rows = np.repeat(np.arange(len(segments)), number)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
    return rows, (segments[rows] ^ patterns[syndrome[rows], nth]) >> GOLAY_CHECK_BITS


def _take(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The listed bits of each value, packed together."""
    out, k = np.zeros(len(values), dtype=np.int64), 0
    while k < len(bits):
        run = 1
        while k + run < len(bits) and bits[k + run] == bits[k] + run:
            run += 1
        out |= ((values >> np.uint64(bits[k])) & np.uint64((1 << run) - 1)).astype(np.int64) << k
        k += run
    return out


def shared_keys(prints: np.ndarray, max_bits: int, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as row numbers and keys: any two at most ``max_bits`` apart share one."""
    values = prints.view(np.uint64)
    edges = [round(64 * k / pieces) for k in range(pieces + 1)]
    rows, keys = [], []
    for n, equal in enumerate(combinations(range(pieces), pieces - max_bits)):
        same = [b for p in equal for b in range(edges[p], edges[p + 1])]
        rest = [b for b in range(64) if b not in set(same)]
        half = min(GOLAY_BITS, len(rest) // 2)
        for side, segment in enumerate((rest[:half], rest[-half:])):
            at, index = codeword_indices(_take(values, segment))
            rows.append(at)
            keys.append((((_take(values, same)[at] << 12 | index) << 1 | side) << 6) | n)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Enough links of at most ``max_bits`` differing bits to connect what such links connect."""
    left, links = np.unique(prints), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count((left ^ here).view(np.uint64)) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(here), int(x)) for x in found]
                reached += list(found)
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, pieces: int | None = None) -> DataFrame:
    """Links (a, b) that connect all fingerprints reachable over steps of ``max_bits`` bits.

    ``prints`` has one bigint column of distinct values.  Keys held by many fingerprints are
    cut into blocks of about ``BLOCK_ROWS``, and every pair of blocks is compared in a task of
    its own; each task returns a spanning forest, never all pairs.  ``pieces`` (by default one
    more than ``max_bits``) makes keys longer: with one more, there are three times as many
    keys and 100 times fewer chance meetings, which pays beyond some 100 million fingerprints.
    """
    if max_bits > 5:
        raise ValueError("two segments bound the differing bits only up to five")
    pieces = pieces or max_bits + 1
    (name,) = prints.columns

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = shared_keys(values, max_bits, pieces)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "print"])

    keys = prints.where(F.col(name).isNotNull()).mapInArrow(keyed, "key bigint, print bigint")
    busy = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / F.lit(BLOCK_ROWS)).cast("int")
    dealt = keys.join(busy, "key").select("key", "print", blocks.alias("blocks")).withColumn("own", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    together = paired.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list("print").alias("prints"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat, at = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            at = at - at[0]
            size = np.diff(at)
            a, b = flat[at[:-1][size == 2]], flat[at[:-1][size == 2] + 1]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
            more = [x for k in np.flatnonzero(size > 2) for x in spanning_links(flat[at[k] : at[k + 1]], max_bits)]
            pairs = np.concatenate([np.stack([a[near], b[near]], axis=1), np.array(more, dtype=np.int64).reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return together.select("prints").mapInArrow(compared, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4, pieces: int | None = None
) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over such links, the own one included.
    Only distinct fingerprints are compared, so copies cost nothing.  A null text is an empty
    one, and all texts without words are linked (fingerprint 0).  Null ids keep their rows
    and never name a component unless no member has an id; repeated ids keep all their rows.
    Other columns of ``docs``, whatever their names, are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    rows = cut_lineage(rows)
    firsts = cut_lineage(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = connected_components(linked_fingerprints(firsts.select("fingerprint"), max_bits, pieces))
    named = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs``, unchanged, less all but one of each group of near duplicates.

    The row with the smallest id stays, and of several such rows one.  ``docs`` is read twice
    and must give its rows in the same order both times, as stored tables do.
    """
    row = "row number of near duplicates"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    found = near_duplicates(numbered.select(F.struct(id_col, row).alias("at"), text_col), "at", text_col, **settings)
    kept = cut_lineage(found.where(F.col("at") == F.col("component_id")).select(f"at.`{row}`"))
    return numbered.join(kept, row, "left_semi").drop(row)
