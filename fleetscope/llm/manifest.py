"""A Merkle tree over the rows of a dataset: one root for all rows, and a proof for each.

Rows are leaves. In every group the leaves stand in order, and each run of
``fanout`` consecutive nodes becomes their parent, level by level, until one is
left. The groups' top nodes become the root in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.ordering import numbered
from fleetscope.llm.store import stored

#: Most nodes of one level that a task holds at once.
BLOCK_NODES = 1024
#: The siblings of a node at one level, joined: those before it and those behind it.
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values as hex text. Each value has its length in front; null is a dash."""
    values = (F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns)
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class Subtree:
    """Some levels above a run of nodes. Every parent keeps its hash state as it was before each child."""

    def __init__(self, nodes: list[str], levels: int, fanout: int):
        self.levels: list[list[tuple]] = []
        self.fanout = fanout
        for _ in range(levels):
            slots, parents = [], []
            for start in range(0, len(nodes), fanout):
                run, state = nodes[start : start + fanout], sha256()
                for slot, node in enumerate(run):
                    slots.append((state.copy(), "".join(run[:slot]), "".join(run[slot + 1 :])))
                    state.update(node.encode())
                parents.append(state.hexdigest())
            self.levels.append(slots)
            nodes = parents
        self.top = nodes[0]

    def slots(self, node: int) -> Iterator[tuple]:
        """State, left siblings and right siblings at every level above a node."""
        for level in self.levels:
            yield level[node]
            node //= self.fanout


def resumed(digest: str, slots: Iterable[tuple]) -> str:
    """The top node if ``digest`` stood in these slots: each parent's hash goes on from the state before the slot."""
    for before, _, right in slots:
        state = before.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def _levels(size: int, fanout: int) -> int:
    """Levels needed until ``size`` nodes have become one."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


class _Tree:
    """The steps of one tree, for a given ``fanout``."""

    def __init__(self, fanout: int):
        self.fanout, self.block_levels = fanout, max(1, _levels(BLOCK_NODES + 1, fanout) - 1)
        self.width = fanout**self.block_levels

    def blocks(self, nodes: DataFrame) -> DataFrame:
        """Nodes in runs of ``width``, each run in one row. Blocks bound what a task holds, whatever a group's size."""
        block = F.floor(F.col("position") / self.width).alias("block")
        node = F.struct("position", *(c for c in nodes.columns if c not in ("group", "position", "size")))
        runs = nodes.groupBy("group", block).agg(F.max("size").alias("size"), F.array_sort(F.collect_list(node)).alias("nodes"))
        return stored(runs, "tree-blocks")

    def subtree(self, size: int, digests: list[str]) -> Subtree:
        return Subtree(digests, min(self.block_levels, _levels(size, self.fanout)), self.fanout)

    def tops(self, blocks: DataFrame) -> DataFrame:
        """The top node of every block, as the nodes of the next tree."""

        def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch["size"].to_pylist(), batch["digests"].to_pylist(), strict=True)
                tops = [self.subtree(size, digests).top for size, digests in rows]
                yield pa.RecordBatch.from_arrays([batch["group"], batch["block"], batch["above"], pa.array(tops, pa.string())],
                                                 ["group", "position", "size", "digest"])

        rows = blocks.select("group", "block", "size", F.ceil(F.col("size") / self.width).alias("above"),
                             F.col("nodes.digest").alias("digests"))
        group = dict(blocks.dtypes)["group"]
        return rows.mapInArrow(climb, f"group {group}, position long, size long, digest string")

    def paths(self, nodes: DataFrame) -> DataFrame:
        """For every node (group, position, size, digest): its ``proof`` and its group's ``top``."""
        nodes = stored(nodes, "tree-nodes")
        if nodes.where("size > 1").isEmpty():
            return nodes.select("group", "position", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("top"))
        blocks = self.blocks(nodes)
        group = dict(nodes.dtypes)["group"]

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    tree = self.subtree(row["size"], [n["digest"] for n in row["nodes"]])
                    out = [
                        {"group": row["group"], "position": n["position"], "top": row["top"],
                         "proof": [{"left": left, "right": right} for _, left, right in tree.slots(i)] + row["proof"]}
                        for i, n in enumerate(row["nodes"])
                    ]
                    yield pa.RecordBatch.from_pylist(out, schema(batch))

        def schema(batch: pa.RecordBatch) -> pa.Schema:
            types = {"group": batch.schema.field("group").type, "position": pa.int64(),
                     "proof": batch.schema.field("proof").type, "top": pa.string()}
            return pa.schema(types.items())

        joined = under(blocks, self.paths(self.tops(blocks)))
        return joined.mapInArrow(descend, f"group {group}, position long, proof {PROOF}, top string")


def under(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Every block with the proof and top of its own top node."""
    above = paths.select(F.col("group").alias("_group"), F.col("position").alias("_position"), "proof", "top")
    return blocks.join(above, blocks["group"].eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_position"))).drop(
        "_group", "_position"
    )


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", found: str | None = None, fanout: int = 2) -> DataFrame:
    """The tree over ``rows``, a table of leaf digests (see :func:`row_digest`), as one row per leaf.

    Leaves ascend by ``key`` within ``group``, and groups by their value; nulls come
    first, and rows with equal keys ascend by digest. Columns: ``key``, ``leaf``,
    ``subroot`` (the group's top), ``root``, ``proof`` (siblings level by level up to
    the root) and ``folded_root``: the root that follows if the row's digest is
    ``found`` and nothing else changed. It differs from ``root`` exactly where a row
    was altered. Without ``found``, or where that is null, the leaf itself is folded.

    Repeated rows are leaves of their own; an empty table has no leaves and so no
    root. Other columns are not read.
    """
    tree = _Tree(fanout)
    leaves = rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
        (F.col(found) if found else F.lit(None)).cast("string").alias("found"),
    )
    nodes = numbered(leaves, "group", ["key", "digest"]).withColumnsRenamed({"_position": "position", "_size": "size"})
    blocks = tree.blocks(nodes)
    subroots = stored(tree.paths(tree.tops(blocks)), "subroots")
    groups = subroots.where("position = 0").select(F.lit(0).alias("all"), F.col("group").alias("name"), F.col("top").alias("digest"))
    ranks = stored(numbered(groups, "all", ["name"]), "groups")
    roots = tree.paths(ranks.selectExpr("all AS group", "_position AS position", "_size AS size", "digest"))
    last = ranks.join(roots, F.col("_position") == F.col("position")).select(
        "name", F.col("proof").alias("last"), F.col("top").alias("root")
    )
    above = subroots.join(last, F.col("group").eqNullSafe(F.col("name"))).select(
        "group", "position", F.concat("proof", "last").alias("proof"), F.struct(F.col("top").alias("subroot"), "root").alias("top")
    )
    kind = dict(leaves.dtypes)["key"]

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in ("size", "proof", "top")}
                run = pa.RecordBatch.from_struct_array(batch["nodes"][i].values)
                digests, found = run["digest"].to_pylist(), run["found"].to_pylist()
                inside = tree.subtree(row["size"], digests)
                # What stands above the block is the same for all its leaves, and so are the states there.
                outside = [(sha256(step["left"].encode()), step["left"], step["right"]) for step in row["proof"]]
                proofs, folded = [], []
                for at, (digest, other) in enumerate(zip(digests, found, strict=True)):
                    slots = [*inside.slots(at), *outside]
                    proofs.append([{"left": left, "right": right} for _, left, right in slots])
                    folded.append(resumed(other or digest, slots))
                n = len(digests)
                yield pa.RecordBatch.from_pydict({
                    "key": run["key"], "leaf": run["digest"],
                    "subroot": pa.array([row["top"]["subroot"]] * n, pa.string()), "root": pa.array([row["top"]["root"]] * n, pa.string()),
                    "proof": pa.array(proofs, batch.schema.field("proof").type), "folded_root": pa.array(folded, pa.string()),
                })

    schema = f"key {kind}, leaf string, subroot string, root string, proof {PROOF}, folded_root string"
    return under(blocks, above).mapInArrow(prove, schema).withColumnRenamed("key", key)
