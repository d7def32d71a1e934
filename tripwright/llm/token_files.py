"""Write documents as token ids in flat binary files, in ascending order of document ids.

A folder holds, for each part, ``N.tokens`` (unsigned 16- or 32-bit little-endian integers and
nothing else), ``N.offsets`` (64-bit integers: where each document starts within the part, and
the end) and ``N.documents`` (the document ids, an Arrow file).  The Parquet table ``parts``
says how many tokens lie before each part, a running sum over the parts.  Readers map the
files into memory where the folder is local.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.session import cut_lineage, open_store, ship_package

CACHED_WORDS, LONGEST_CACHED = 1_000_000, 60
#: Texts whose words are held in memory together.
TEXTS_AT_ONCE = 2_000
READ_BYTES = 16 << 20


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer does not drop white space between words")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """Packed ids of whole texts, each with the end id; a null text is an empty one."""
        texts = pc.fill_null(texts, "")
        for blank in "\n\t\r":
            texts = pc.replace_substring(texts, blank, " ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        packed = list(map(self.known.get, distinct))
        new = [k for k, ids in enumerate(packed) if ids is None]
        for a in range(0, len(new), 10_000):
            places = new[a : a + 10_000]
            for k, made in zip(places, self.tokenizer.encode_batch_fast([distinct[k] for k in places], add_special_tokens=False)):
                packed[k] = array(self.dtype.char, made.ids).tobytes()
                if len(distinct[k]) <= LONGEST_CACHED:
                    self.known[distinct[k]] = packed[k]
        tokens = pa.ListArray.from_arrays(split.offsets, pa.array(packed, pa.binary()).take(words.indices))
        return pc.binary_join_element_wise(pc.binary_join(tokens, b""), np.array([end], dtype=self.dtype).tobytes(), b"")


@cache
def encoder(file_name: str) -> WordEncoder:
    """The encoder of a tokenizer file that was added to the Spark application, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(SparkFiles.get(file_name))


def write_token_files(docs: DataFrame, tokenizer_file: str, end: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, with the id ``end`` after it, into a new folder that all executors reach.

    Texts are put in order first, so each is encoded by the task that writes it.  Rows with one
    id lie side by side and may be spread over parts; null ids come first.  A task writes under
    names of its own and renames at the end, so repeated tasks do no harm.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, dtype = os.path.basename(tokenizer_file), WordEncoder(tokenizer_file).dtype
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("copy", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_first(), F.col("copy")).sortWithinPartitions(F.col("id").asc_nulls_first(), "copy")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = [f"{root}/{part:08}.{kind}" for kind in ("tokens", "offsets", "documents")]
        lengths, ids = [np.zeros(1, dtype=np.int64)], []
        with store.open_output_stream(f"{names[0]}.{own}") as out:
            for batch in batches:
                ids.append(batch.column("id"))
                for a in range(0, len(batch), TEXTS_AT_ONCE):
                    packed = encoder(name).encode(batch.column("text").slice(a, TEXTS_AT_ONCE), end)
                    lengths.append(pc.binary_length(packed).to_numpy() // dtype.itemsize)
                    for tokens in packed:
                        out.write(tokens.as_buffer())
        offsets = np.cumsum(np.concatenate(lengths))
        with store.open_output_stream(f"{names[1]}.{own}") as out:
            out.write(offsets.astype("<i8").tobytes())
        if ids:
            table = pa.Table.from_arrays([pa.chunked_array(ids)], names=["id"])
            with store.open_output_stream(f"{names[2]}.{own}") as out, pa.ipc.new_file(out, table.schema) as file:
                file.write_table(table)
            for file_name in names:
                store.move(f"{file_name}.{own}", file_name)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])]})

    parts = cut_lineage(ordered.select("id", "text").mapInArrow(written, "part int, documents bigint, tokens bigint"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    based = parts.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    id_type = rows.schema["id"].dataType.simpleString()
    based.select("*", F.lit(dtype.str).alias("dtype"), F.lit(id_type).alias("id_type")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, tokens) of every document: the tokens before it in all files, and its own as unsigned 32-bit integers."""
    ship_package(spark)
    parts = spark.read.parquet(f"{folder}/parts")
    first = parts.first()
    if first is None:
        return spark.createDataFrame([], "id bigint, start bigint, tokens binary")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)

        def opened(name: str) -> pa.NativeFile:
            return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)

        def flat(name: str, dtype: str) -> np.ndarray:
            with opened(name) as file:
                return np.frombuffer(file.read_buffer(), dtype=dtype)

        for row in (r for batch in batches for r in batch.to_pylist()):
            name = f"{root}/{row['part']:08}"
            tokens, offsets = flat(f"{name}.tokens", row["dtype"]), flat(f"{name}.offsets", "<i8")
            with opened(f"{name}.documents") as file:
                ids = pa.ipc.open_file(file).read_all().column("id").combine_chunks()
            a = 0
            while a < len(ids):
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + READ_BYTES // 4, "right")) - 1)
                own = [tokens[offsets[k] : offsets[k + 1]].astype("<u4").tobytes() for k in range(a, b)]
                yield pa.RecordBatch.from_arrays([ids[a:b], pa.array(row["first_token"] + offsets[a:b]), pa.array(own, pa.binary())], names=["id", "start", "tokens"])
                a = b

    spread = parts.repartition(parts.count(), "part")
    return spread.mapInArrow(documents, f"id {first['id_type']}, start bigint, tokens binary")
