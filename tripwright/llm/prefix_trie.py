"""Find the openings that conversations share, as a tree with one node per distinct sequence of first turns.

Conversations may continue another one: they open with the first turns of a founding
conversation and go on with turns of their own.  Their texts are never put together for that.
Each turn is known by a reference, the digest of its role and text, and each run of turns by a
product of references.  Products can be combined, so that of any opening follows from the
founder's turns and from the own turns behind them.  Openings with equal products form a node,
and the references of their last turns and of the openings before must then be equal too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.session import cut_lineage, ship_package

MODULUS = (1 << 127) - 1
#: What the product of a run is multiplied with for each further turn.
STEP = int.from_bytes(hashlib.sha256(b"turn").digest()[:15], "big")
#: A run of turns: its product, the reference of its last turn, and the characters of all its texts.
RUN = pa.struct([("product", pa.binary()), ("mark", pa.binary()), ("chars", pa.int64())])
NO_TURNS = "named_struct('product', unhex(repeat('00', 16)), 'mark', unhex(''), 'chars', 0L)"
#: Ids within a range of this size are joined to one text before they are digested.
IDS_TOGETHER = 10_000


def opening_runs(turns: list[dict], modulus: int = MODULUS) -> list[dict]:
    """The runs of the first 1, 2, ... turns, each given by mark and chars."""
    product, chars, runs = 0, 0, []
    for turn in turns:
        product = (product * STEP + int.from_bytes(turn["mark"], "big")) % modulus
        chars += turn["chars"]
        runs.append({"product": product.to_bytes(16, "big"), "mark": turn["mark"], "chars": chars})
    return runs


def with_other_head(runs: list[dict], old: dict, new: dict, modulus: int = MODULUS) -> list[dict]:
    """Successive runs that all begin with the turns of ``old``, as they are with those of ``new`` in their place."""
    change, moved = int.from_bytes(new["product"], "big") - int.from_bytes(old["product"], "big"), []
    for run in runs:
        change = change * STEP % modulus
        product = (int.from_bytes(run["product"], "big") + change) % modulus
        moved.append({"product": product.to_bytes(16, "big"), "mark": run["mark"], "chars": run["chars"] - old["chars"] + new["chars"]})
    return moved


def rebuilt_paths(turns: DataFrame, founder: Column, shared: Column, modulus: int) -> DataFrame:
    """(id, path) per conversation: its runs from no turn to all turns, the shared ones taken from the founder."""
    spark_type = "array<struct<product:binary,mark:binary,chars:bigint>>"

    @F.arrow_udf(spark_type)
    def runs(lists: pa.Array) -> pa.Array:
        return pa.array([opening_runs(turns, modulus) for turns in lists.to_pylist()], pa.list_(RUN))

    @F.arrow_udf(spark_type)
    def moved(lists: pa.Array, old: pa.Array, new: pa.Array) -> pa.Array:
        rows = zip(lists.to_pylist(), old.to_pylist(), new.to_pylist())
        return pa.array([with_other_head(*row, modulus) for row in rows], pa.list_(RUN))

    def marked(turn: Column) -> Column:
        whole = F.concat(F.length(turn["role"]).cast("string"), F.lit(" "), turn["role"], turn["text"])
        return F.struct(F.unhex(F.sha2(whole.cast("binary"), 256)).alias("mark"), F.length(turn["text"]).cast("bigint").alias("chars"))

    none, size = F.expr(NO_TURNS), F.size("own")
    sorted_turns = turns.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    own = cut_lineage(sorted_turns.select("id", founder.alias("founder"), F.coalesce(shared, F.lit(0)).cast("int").alias("shared"), runs(F.transform("turns", marked)).alias("own")))
    longest = own.agg(F.max("shared")).first()[0] or 0
    founders = own.select(F.col("id").alias("founder"), F.slice("own", 1, longest).alias("head"))
    joined = own.join(founders, "founder", "left").select(
        "id", F.coalesce(F.slice("head", F.lit(1), F.col("shared")), F.array()).alias("head"),
        F.slice("own", F.col("shared") + 1, size).alias("rest"), F.coalesce(F.get("own", F.col("shared") - 1), none).alias("old"),
    )
    rest = moved(F.col("rest"), F.col("old"), F.coalesce(F.get("head", F.size("head") - 1), none))
    return cut_lineage(joined.select("id", F.concat(F.array(none), F.col("head"), rest).alias("path")))


def id_digests(ends: DataFrame) -> DataFrame:
    """(product, ends_sha256): digest of the ids of each group, ascending and joined by commas.

    Ids are joined in short ranges first, so the task that digests a group reads few rows.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[bytes, str]]:
            key, digest = None, hashlib.sha256()
            for batch in batches:
                for product, ids in zip(batch.column("product").to_pylist(), batch.column("ids").to_pylist()):
                    if product == key:
                        digest.update(b"," + ids.encode())
                        continue
                    if key is not None:
                        yield key, digest.hexdigest()
                    key, digest = product, hashlib.sha256(ids.encode())
            if key is not None:
                yield key, digest.hexdigest()

        made = list(groups())
        yield pa.RecordBatch.from_pydict({"product": pa.array([k for k, _ in made], pa.binary()), "ends_sha256": pa.array([d for _, d in made], pa.string())})

    ranges = ends.groupBy("product", F.floor(F.col("id") / IDS_TOGETHER).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"))
    return ranges.repartition("product").sortWithinPartitions("product", "range").select("product", "ids").mapInArrow(digests, "product binary, ends_sha256 string")


def shared_openings(
    turns: DataFrame, founder: Column | None = None, shared: Column | None = None,
    conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", modulus: int = MODULUS,
) -> DataFrame:
    """One row per node: a distinct opening of one or more conversations, the empty one included.

    ``founder`` and ``shared`` are expressions over the column ``id``, a conversation's whole
    number: it opens with the first ``shared`` turns of ``founder`` (all if there are fewer,
    none if it doesn't exist), followed by its own turns after as many.  By default
    conversations stand for themselves.  Columns of a node:

    - ``conv_id``: the smallest conversation with this opening; ``n_convs`` counts them
    - ``depth``: turns of the opening; ``parent_conv_id``: ``conv_id`` of the opening without the last
    - ``n_children`` and ``n_leaves``: openings that are one turn longer, and longest ones that begin with it
    - ``saved_tokens``: characters that need no second reading where this opening and those
      that begin with it are read once for all conversations, counted from its last turn on
    - ``ends_sha256``: digest of the ascending, comma-joined conversations that end here

    Turns are ordered as in ``chat_format``: by number, nulls first, then by role and text;
    repeated rows all count, and a null role or text is an empty one.  Rows without a
    conversation belong to none and are left out.  Without conversations there are no nodes.
    A conversation's references, 60 bytes a turn, are held as one row.  Every sum over
    conversations is formed in parts before rows with one opening meet.
    """
    ship_package(turns.sparkSession)
    filled = turns.select(F.col(conversation).alias("id"), F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("turn"))
    paths = rebuilt_paths(filled.where("id is not null"), F.col("id") if founder is None else founder, F.lit(0) if shared is None else shared, modulus)
    paths = paths.withColumn("length", F.size("path") - 1)

    def step(run: Column, depth: Column) -> Column:
        before = F.get("path", depth - 1)
        return F.struct(depth.alias("depth"), run["product"].alias("product"), before["product"].alias("parent"), F.xxhash64(run["mark"], before["product"]).alias("check"), F.coalesce(before["chars"], F.lit(0)).alias("chars_before"))

    steps = F.inline(F.transform("path", step))
    # The smallest conversation of a node owns it.  Below a node that it owns, a conversation owns all its nodes.
    same = F.min("check") == F.max("check")
    owner = F.when(same, F.min("id")).otherwise(F.raise_error(F.lit("different openings have equal products")).cast("bigint")).alias("owner")
    nodes = cut_lineage(paths.select("id", "length", steps).groupBy("product").agg(owner, F.max("depth").alias("depth"), F.every(F.col("depth") == F.col("length")).alias("leaf")))
    owned = nodes.groupBy(F.col("owner").alias("id")).agg(F.min("depth").alias("first"), F.some("leaf").alias("leaf"))
    first = F.coalesce("first", F.col("length") + 1)
    known = paths.join(owned, "id", "left").select("id", "length", F.coalesce("leaf", F.lit(False)).alias("leaf"), first.alias("first"), F.get("path", first - 1)["chars"].alias("known_chars"), steps)
    tree = known.groupBy("product").agg(
        F.min("id").alias("conv_id"), F.max("depth").cast("bigint").alias("depth"), F.max("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if((F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("first"))).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("depth") < F.col("first"), F.col("known_chars") - F.col("chars_before")).otherwise(0)).alias("saved_tokens"),
    )
    ends = id_digests(paths.select("id", F.get("path", F.col("length"))["product"].alias("product")))
    parents = nodes.select(F.col("product").alias("parent"), F.col("owner").alias("parent_conv_id"))
    return tree.join(ends, "product", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
