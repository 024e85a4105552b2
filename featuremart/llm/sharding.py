"""Place documents in shards by a weighted hash tree.

Shards hang in racks and racks in regions.  A document descends level by level:
every child draws ``-ln(u) / weight`` with ``u`` hashed from the document and
the child, and the smallest draw wins, so a child gets documents in proportion
to its weight.  A draw depends on nothing but the document, the child and its
weight: when weights change in one subtree, documents move only into it, out of
it or inside it, and a shard that joins in a region of its own takes documents
only into itself.

Slots number the documents of a shard without gaps.  Documents are numbered
inside small hash cells, and the cells' offsets come from one count for each
cell, so no task sees a whole shard.

Edge cases: a NULL text has no bytes; documents without a doc_id are placed by
their text; repeated rows go to the same shard, in slots of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuremart.llm.tables import saved

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]
_CELLS = 1024


def even_tree(regions: int = 3, racks: int = 2, shards: int = 4) -> Tree:
    """A tree of equal shards numbered from 0."""
    return {
        f"region{r}": {f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return tree | {f"region of shard {shard}": {f"rack of shard {shard}": {shard: weight}}}


def _children(tree: Tree) -> dict[str, list[tuple[str, float]]]:
    """Children of each inner node with their total weights; the root is ''."""
    out: dict[str, list[tuple[str, float]]] = {"": []}
    for region, racks in tree.items():
        out[""].append((region, sum(sum(s.values()) for s in racks.values())))
        out[region] = [(rack, sum(shards.values())) for rack, shards in racks.items()]
        out |= {rack: [(str(s), w) for s, w in shards.items()] for rack, shards in racks.items()}
    return {node: [(name, w) for name, w in below if w > 0] for node, below in out.items()}


def shard_of(tree: Tree, key: Column) -> Column:
    """Shard number for a long key."""
    nodes = [
        (F.lit(node), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight")) for name, w in below]))
        for node, below in _children(tree).items() if below
    ]
    below = F.create_map(*[x for pair in nodes for x in pair])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_min(F.transform(below[node], draw))["name"]
    return node.cast("int")


def place(docs: DataFrame, tree: Tree, next_tree: Tree | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot and next_shard.

    size is the UTF-8 bytes of the text plus 8 for the document's id;
    next_shard is the shard under ``next_tree``, if given.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(tree, key).alias("shard"),
        (shard_of(next_tree, key) if next_tree else F.lit(None).cast("int")).alias("next_shard"),
        F.pmod(F.xxhash64(key, F.crc32(text.cast("binary"))), F.lit(_CELLS)).cast("int").alias("cell"),
    )
    rows = saved(rows, "placed")
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.select("shard", "cell", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("slot", F.row_number().over(inside))
    # a row for each shard and cell: at most the tree's shards times _CELLS
    return numbered.join(F.broadcast(cells), ["shard", "cell"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("slot") - 1).alias("slot"), "next_shard")
