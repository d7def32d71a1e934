"""Place rows in shards by a tree of weighted hash draws over regions, racks and shards.

At each level every child makes a draw from the row's key and its own name, scaled by its
weight, and the lowest draw wins.  A child's draw changes only with its own weight, so when
shards are added or resized, rows move only into subtrees that gained weight or out of those
that lost it.  A shard that comes as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.session import cut_lineage

UNITS = 1 << 53


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards numbered from 0, filling racks and regions in turn."""
    return [Shard(n, f"region {n // (racks * shards_per_rack)}", f"rack {n // shards_per_rack}") for n in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree and one more shard, alone in a region and rack of its own."""
    number = 1 + max((s.number for s in tree), default=-1)
    return [*tree, Shard(number, f"region of shard {number}", f"rack of shard {number}", weight)]


def _winner(key: str, weights: dict[str, float]) -> str:
    """SQL for the full name of the child with the lowest draw: -ln(u) / weight, with u in (0, 1] from key and name."""
    draws = [f"struct(-ln((shiftrightunsigned(xxhash64({key}, '{name}'), 11) + 1) / {UNITS}D) / {float(weight)}D AS draw, '{name}' AS name)" for name, weight in sorted(weights.items())]
    return f"least({', '.join(draws)}).name" if len(draws) > 1 else f"'{next(iter(weights))}'"


def place(rows: DataFrame, key: str, tree: list[Shard], name: str) -> DataFrame:
    """``rows`` with one more column: the number of the shard that the column ``key`` falls to.

    Equal keys share a shard; a null key is a key like any other.  Names of regions and racks
    consist of letters, digits and blanks.
    """
    if not tree or any(s.weight <= 0 or not f"{s.region}{s.rack}".replace(" ", "").isalnum() for s in tree):
        raise ValueError("a tree needs at least one shard, weights above zero and plain names")
    levels = [("", f"{name} region"), (f"{name} region", f"{name} rack"), (f"{name} rack", f"{name} leaf")]
    for depth, (above, column) in enumerate(levels):
        parents: dict[str, dict[str, float]] = {}
        for s in tree:
            names = [s.region, s.rack, str(s.number)]
            children = parents.setdefault("/".join(names[:depth]), {})
            child = "/".join(names[: depth + 1])
            children[child] = children.get(child, 0.0) + s.weight
        cases = " ".join(f"WHEN '{parent}' THEN {_winner(key, children)}" for parent, children in parents.items())
        rows = rows.withColumn(column, F.expr(f"CASE {f'`{above}`' if above else repr('')} {cases} END"))
    return rows.withColumn(name, F.substring_index(f"{name} leaf", "/", -1).cast("int")).drop(*(column for _, column in levels))


def number_in_groups(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, however large a group is.

    Rows are counted within the partitions they lie in, and each partition's rows start after
    those of the partitions before it, so no task sees more than a partition.
    """
    rows = cut_lineage(rows).withColumn("row of all", F.monotonically_increasing_id())
    rows = rows.withColumn("part", F.shiftright("row of all", 33))
    sizes = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("of group"), F.col("part").alias("of part"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("row of all")) - 1
    placed = rows.withColumn("within", within).join(starts, F.col(group).eqNullSafe(F.col("of group")) & (F.col("part") == F.col("of part")))
    return placed.withColumn(name, F.col("start") + F.col("within")).drop("row of all", "part", "within", "of group", "of part", "start")


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, size, text_crc32, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes and eight more for the id; a null text is an empty one.
    ``slot`` counts the rows of a shard from 0.  ``grown_shard`` is the shard in the grown tree.
    Rows with one id, or with a null id, share a shard.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = place(place(rows, "id", tree, "shard"), "id", grown, "grown_shard")
    return number_in_groups(placed, "shard", "slot").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard")
