"""Align the tokens of two tokenizers over one text, and weigh every aligned pair by its count in all texts.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two are
linked, and the tokens since the last such place form a group.  Counts of linked pairs are taken
without holding the links of the corpus in memory.  Texts are aligned in chunks, and each chunk
writes one compressed run of sorted (pair, document) records for every class of right-hand
tokens.  The pair counts of runs are merged within a task, smallest first, and then between
tasks, a hundred at a time.  As pairs lie side by side for each right-hand token, the merged
counts show which of them is its most frequent.  The runs of a class are then dealt over as many
tasks as the input needs.  Each of them gets the counts of its class, streams its runs past them
and gives every document its share.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import struct
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.session import cut_lineage, ship_package

#: Tokens of neither kind reach over a space like these, so words between them are aligned by themselves.
BETWEEN_WORDS = re.compile(r"(?<=\S) |(?<=[^ ]) (?=\S)")
#: Texts without such white space can be split at every space.
IRREGULAR = re.compile(r"^ |  |[^\S ] (?:\s|$)")
CACHED_WORDS, LONGEST_CACHED = 400_000, 60
CHUNK_CHARS = 8_000_000
MERGED_TOGETHER = 16
#: Tasks whose counts are merged in one go.
MERGED_TASKS = 100
HEAD = struct.Struct("<qqq")


def byte_of_char() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: themselves if printable, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}


class Aligner:
    """Aligns words of a byte-level tokenizer file (left) and a SentencePiece model (right), each distinct word once."""

    def __init__(self, left_file: str, right_file: str):
        self.left = Tokenizer.from_file(left_file)
        self.left.encode_special_tokens = True
        self.right = sentencepiece.SentencePieceProcessor(model_file=right_file)
        chars, pieces = byte_of_char(), [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.left_bytes = {i: bytes(chars.get(c, 0) for c in token) for token, i in self.left.get_vocab().items()}
        self.right_bytes = [bytes([int(p[1:-1], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = [self.right.piece_to_id("▁")]
        self.n_left = max(self.left_bytes) + 1
        self.n_right = len(pieces)
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def aligned(self, text: bytes, left: list[int], right: list[int]) -> tuple[int, int, str, bytes] | None:
        """(left tokens, right tokens, groups, linked pairs), or None if the tokens don't spell the text."""
        if b"".join([self.left_bytes[i] for i in left]) != text or b"".join([self.right_bytes[i] for i in right]) != text:
            return None
        ends = {end: k for k, end in enumerate(accumulate(len(self.left_bytes[i]) for i in left), 1)}
        a = b = 0
        groups, pairs = [], []
        for to_b, end in enumerate(accumulate(len(self.right_bytes[i]) for i in right), 1):
            if to_a := ends.get(end):
                groups.append(",".join(map(str, left[a:to_a])) + "|" + ",".join(map(str, right[b:to_b])))
                pairs.append(right[to_b - 1] * self.n_left + left[to_a - 1])
                a, b = to_a, to_b
        return len(left), len(right), ";".join(groups), np.array(pairs, dtype=np.int64).tobytes()

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """The alignment of a space and each text; nothing for null and empty texts and those the tokens don't spell."""
        split = [[] if not t else (BETWEEN_WORDS.split(t) if IRREGULAR.search(t) else t.split(" ")) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list(set().union(*split) - self.known.keys())
        for k in range(0, len(new), 10_000):
            words = new[k : k + 10_000]
            left = self.left.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
            for word, a, b in zip(words, left, self.right.encode(words, num_threads=1)):
                self.known[word] = self.aligned(b" " + word.encode(), a.ids, b if word else self.space)
        made = []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                made.append((0, 0, "", b""))
            else:
                n_left, n_right, groups, pairs = zip(*found)
                made.append((sum(n_left), sum(n_right), ";".join(groups), b"".join(pairs)))
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self.known[word]
        return made


@cache
def aligner(left_name: str, right_name: str) -> Aligner:
    """The aligner of two files that were added to the Spark application, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(SparkFiles.get(left_name), SparkFiles.get(right_name))


class PairCounts:
    """Counts of sorted pairs from many parts, merged smallest first."""

    def __init__(self):
        self.parts: list[tuple[int, int, tuple[np.ndarray, np.ndarray]]] = []
        self.added = 0

    def add(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.added += 1
        heapq.heappush(self.parts, (len(pairs), self.added, (pairs, counts)))
        if len(self.parts) == MERGED_TOGETHER:
            self.add(*merge_counts([heapq.heappop(self.parts)[2] for _ in range(MERGED_TOGETHER // 2)]))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return merge_counts([part for *_, part in self.parts])


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted (pairs, counts) from several."""
    pairs, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(pairs, kind="stable")
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return pairs[order][starts], np.add.reduceat(counts[order], starts)


def pack_counts(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(pairs, prepend=0).tobytes() + counts.astype(np.int64).tobytes(), 1)


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(2, -1)
    return np.cumsum(steps), counts


def make_runs(links: list[bytes], n_left: int, n_right: int, classes: int, totals: dict[int, PairCounts]) -> Iterator[tuple[int, bytes]]:
    """(class, run) for the links of a chunk's documents; the class of a pair is its right token modulo ``classes``.

    A run holds the distinct pairs in order, how many documents have each, and for every such
    document its number in the chunk and how often it has the pair.  The counts of the pairs
    are added to the ``totals`` of their class.
    """
    pairs = np.frombuffer(b"".join(links), dtype=np.int64)
    docs = np.repeat(np.arange(len(links)), [len(own) // 8 for own in links])
    records, times = np.unique((pairs // n_left % classes * (n_left * n_right) + pairs) * len(links) + docs, return_counts=True)
    pairs, docs = np.divmod(records, len(links))
    edges = np.searchsorted(pairs, np.arange(classes + 1) * (n_left * n_right))
    for k in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[k], edges[k + 1])
        keys, starts, sizes = np.unique(pairs[own] - k * (n_left * n_right), return_index=True, return_counts=True)
        totals.setdefault(k, PairCounts()).add(keys, np.add.reduceat(times[own], starts))
        parts = (np.diff(keys, prepend=0), sizes.astype("<u4"), docs[own].astype("<u4"), times[own].astype("<u4"))
        yield k, zstandard.compress(HEAD.pack(len(keys), len(docs[own]), len(links)) + b"".join(p.tobytes() for p in parts), 1)


def read_run(run: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(documents in the chunk, pairs, documents per pair, document numbers, times) of a run."""
    data = zstandard.decompress(run)
    n_pairs, n_records, n_docs = HEAD.unpack_from(data)
    steps = np.frombuffer(data, np.int64, n_pairs, HEAD.size)
    rest = np.frombuffer(data, "<u4", n_pairs + 2 * n_records, HEAD.size + 8 * n_pairs).astype(np.int64)
    return n_docs, np.cumsum(steps), rest[:n_pairs], rest[n_pairs : n_pairs + n_records], rest[n_pairs + n_records :]


def shares(rows: Iterator[tuple[int, int, bytes | None, bytes | None]], n_left: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(chunk, documents, sums of counts, links that are the best) for each run among ``rows``.

    ``rows`` are (class, chunk, run, None) or (class, chunk, None, counts of the whole class), in
    any order.  Runs wait on disk until all counts are there.  Memory holds the distinct pairs of
    the class, which the vocabularies bound, and one run.
    """
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    with tempfile.TemporaryFile() as spill:
        for class_, chunk, run, counts in rows:
            if run is None:
                known[class_] = unpack_counts(counts)
            else:
                spill.write(struct.pack("<qq", chunk, len(run)) + run)
        if not known:
            return
        pairs, counts = merge_counts(list(known.values()))
        starts = np.flatnonzero(np.diff(pairs // n_left, prepend=-1))
        best = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
        spill.seek(0)
        while head := spill.read(16):
            chunk, size = struct.unpack("<qq", head)
            n_docs, own, sizes, docs, times = read_run(spill.read(size))
            at = np.repeat(np.searchsorted(pairs, own), sizes)
            found, n_best = np.zeros(n_docs, dtype=np.int64), np.zeros(n_docs, dtype=np.int64)
            np.add.at(found, docs, counts[at] * times)
            np.add.at(n_best, docs, best[at] * times)
            hit = np.flatnonzero(found)
            yield chunk, hit, found[hit], n_best[hit]


def merge_between_tasks(counts: DataFrame, tasks: int, classes: int) -> DataFrame:
    """One row (class_, task, counts) per class from one per class and task, each step merging ``MERGED_TASKS`` tasks."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], PairCounts] = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals.setdefault((row["class_"], row["task"]), PairCounts()).add(*unpack_counts(row["counts"]))
        for (class_, task), own in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([class_], pa.int32()), pa.array([task], pa.int64()), pa.array([pack_counts(*own.total())])], names=["class_", "task", "counts"])

    while True:
        tasks = -(-tasks // MERGED_TASKS)
        counts = counts.withColumn("task", F.floor(F.col("task") / MERGED_TASKS))
        place = (F.col("class_") * tasks + F.col("task")).cast("int")
        counts = counts.repartitionById(classes * tasks, place).mapInArrow(merged, "class_ int, task bigint, counts binary")
        if tasks <= 1:
            return counts


def align_documents(docs: DataFrame, left_file: str, right_file: str, id_col: str = "doc_id", text_col: str = "text", classes: int = 64) -> DataFrame:
    """One row per document: (id, n_left, n_right, n_groups, n_best, count_sum, groups_sha256).

    ``left_file`` is a byte-level tokenizer, which gets a space and the text; ``right_file`` a
    SentencePiece model, which puts a space before the text itself.  ``n_groups`` is also the
    number of links, as no token is empty.  A pair's count is its number of links in all
    documents.  ``count_sum`` adds up the counts of a document's links, and ``n_best`` says for
    how many of them no other left-hand token is more often linked to the right-hand one.
    ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    sides.  Documents that are null or empty, or that the tokens of a side don't spell, have
    zeros and an empty string; repeated rows all count, and other columns are not read.

    Right-hand tokens fall into ``classes``, whose counts fit in memory one at a time.  However
    frequent a token is, the runs of its class are dealt over more tasks as the input grows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    for file in (left_file, right_file):
        spark.sparkContext.addFile(file)
    names = os.path.basename(left_file), os.path.basename(right_file)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    both = Aligner(left_file, right_file)
    n_left, n_right = both.n_left, both.n_right

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = aligner(*names), TaskContext.get().partitionId()
        chunk, totals = task << 32, {}

        def chunk_rows(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
            made, links = [], []
            for a in range(0, len(texts), 500):
                for left, right, groups, pairs in own.align(texts[a : a + 500]):
                    made.append((left, right, len(pairs) // 8, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
                    links.append(pairs)
            left, right, groups, digests = zip(*made)
            numbers = pa.array(range(len(made)), pa.int32())
            yield batch_of(len(made), chunk=pa.array([chunk] * len(made)), doc=numbers, id=ids, n_left=left, n_right=right, n_groups=groups, groups_sha256=digests)
            for k, run in make_runs(links, n_left, n_right, classes, totals) if any(links) else ():
                yield batch_of(1, chunk=[chunk], class_=[k], run=[run])

        def batch_of(size: int, **columns) -> pa.RecordBatch:
            kinds = {"chunk": pa.int64(), "doc": pa.int32(), "id": id_type, "n_left": pa.int64(), "n_right": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "class_": pa.int32(), "run": pa.binary(), "counts": pa.binary()}
            arrays = [pa.nulls(size, kind) if name not in columns else columns[name] if isinstance(columns[name], pa.Array) else pa.array(columns[name], kind) for name, kind in kinds.items()]
            return pa.RecordBatch.from_arrays(arrays, names=list(kinds))

        for batch in batches:
            id_type, texts, chars, first = batch.column("id").type, [], 0, 0
            for k, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= CHUNK_CHARS or k == len(batch) - 1:
                    yield from chunk_rows(batch.column("id").slice(first, len(texts)), texts)
                    chunk, texts, chars, first = chunk + 1, [], 0, k + 1
        for k, counts in totals.items():
            yield batch_of(1, chunk=[task << 32], class_=[k], counts=[pack_counts(*counts.total())])

    id_type = rows.schema["id"].dataType.simpleString()
    made = cut_lineage(rows.mapInArrow(aligned, f"chunk bigint, doc int, id {id_type}, n_left bigint, n_right bigint, n_groups bigint, groups_sha256 string, class_ int, run binary, counts binary"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*(batch.column(c) for c in ("class_", "chunk", "run", "counts"))))
        for chunk, numbers, sums, best in shares(rows, n_left):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(numbers), chunk)), pa.array(numbers.astype(np.int32)), pa.array(sums), pa.array(best)], names=["chunk", "doc", "count_sum", "n_best"])

    tasks = max(1, made.rdd.getNumPartitions())
    own_task = F.shiftright("chunk", 32)
    counts = merge_between_tasks(made.where("counts is not null").select("class_", own_task.alias("task"), "counts"), tasks, classes)
    # A class gets one more task for every ``classes`` tasks that read the documents.
    split = -(-tasks // classes)
    runs = made.where("run is not null").select("class_", "chunk", "run", F.lit(None).cast("binary").alias("counts"), (own_task % split).alias("part"))
    copies = counts.select("class_", F.lit(0).cast("bigint").alias("chunk"), F.lit(None).cast("binary").alias("run"), "counts", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(split - 1).cast("bigint"))).alias("part"))
    dealt = runs.union(copies).repartitionById(classes * split, (F.col("class_") * split + F.col("part")).cast("int"))
    shared = dealt.select("class_", "chunk", "run", "counts").mapInArrow(weighed, "chunk bigint, doc int, count_sum bigint, n_best bigint")
    sums = shared.groupBy("chunk", "doc").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return made.where("class_ is null").join(sums, ["chunk", "doc"], "left").select(
        F.col("id").alias(id_col), "n_left", "n_right", "n_groups",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
