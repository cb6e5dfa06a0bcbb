"""A Merkle manifest of a dataset: one digest that stands for all rows, and proofs for single rows.

Rows are leaves. Within a group (such as a source) they stand in a fixed order; every 16
consecutive nodes become one node, until one is left, the group's root. The groups' roots
likewise give the root of the dataset.

Inner nodes are stored as records from a node's digest to its children, in packs of three levels
(4096 leaves), so no task holds more than a pack and each pass over the data covers three levels.
A request for a leaf descends from the root by the digits of the leaf's rank, collects the
children it does not choose, and reverses the segments of its path: the proof. Whoever has the
leaf and the proof can fold them to the root again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlake.functions.ids import number_rows
from adlake.llm.store import stored

FANOUT, HEIGHT = 16, 3
_PACK = FANOUT**HEIGHT
_PACKS = "tree long, at long, digest binary, height int, nodes array<binary>, children array<binary>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the values of a row, each with its length in UTF-8 bytes in front; a null is a dash."""
    fields = [F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")))
              for c in columns]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def node_digest(children: bytes) -> bytes:
    """SHA-256 over the hexadecimal digests of a node's children."""
    return sha256(children.hex().encode()).digest()


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has the columns given, with each row's ``tree`` and ``at``; ``passes`` the packs, lowest first."""

    root: str | None
    leaves: DataFrame
    passes: list[DataFrame]
    group_passes: int


def _placed(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with their group's rank among groups (``tree``) and their own within the group (``at``), from 0.

    Rows are sorted by range, so a group may cover many tasks; equal rows are dealt by a number of their own.
    """
    unique = stored(leaves.withColumn("_tie", F.monotonically_increasing_id()), "leaves")
    by = [F.asc_nulls_first(c) for c in (group, *order, "_tie")]
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    placed = stored(unique.orderBy(*by).withColumn("_part", F.spark_partition_id()).withColumn("_place", position), "leaves")
    # One row for each task and group in it.
    runs = placed.groupBy("_part", F.col(group).alias("_group")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    trees = number_rows(runs.select(F.col("_group").alias("_name")).distinct(), [F.asc_nulls_first("_name")], "tree", start=0)
    before = F.sum("_n").over(Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.join(trees, F.col("_group").eqNullSafe(F.col("_name"))).select(
        F.col("_part").alias("_of"), "_group", "tree", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(runs, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*leaves.columns, "tree", (F.col("_place") + F.col("_shift")).alias("at")))


def _pack(table: pa.Table) -> pa.Table:
    """The records of a pack: its nodes, and the root of those given."""
    table = table.sort_by("at")
    level, records, height = table["digest"].to_pylist(), {}, 0
    at = table["at"][0].as_py() // _PACK
    # Only a tree's first pack can be its last one too; it ends where one node is left.
    while len(level) > 1 or at and height < HEIGHT:
        runs = [b"".join(level[i:i + FANOUT]) for i in range(0, len(level), FANOUT)]
        level = [node_digest(r) for r in runs]
        records.update(zip(level, runs))
        height += 1
    return pa.table([table["tree"][:1], pa.array([at]), pa.array(level, pa.binary()), pa.array([height], pa.int32()),
                     pa.array([list(records)], pa.list_(pa.binary())), pa.array([list(records.values())], pa.list_(pa.binary()))],
                    names=["tree", "at", "digest", "height", "nodes", "children"])


def _above(at: str = "at") -> Column:
    return F.floor(F.col(at) / _PACK).cast("long")


def _pack_all(nodes: DataFrame) -> list[DataFrame]:
    """Packs of every three levels, until each tree has a single root."""
    passes = []
    while not passes or not passes[-1].where("at > 0").isEmpty():
        packs = nodes.select("tree", "at", "digest").groupBy("tree", _above().alias("pack")).applyInArrow(_pack, _PACKS)
        passes.append(stored(packs, "packs"))
        nodes = passes[-1]
    return passes


def build_manifest(leaves: DataFrame, *, group: str, order: list[str], digest: str = "leaf") -> Manifest:
    """Build the tree over rows with a binary ``digest`` each.

    Groups stand in the order of their names, and rows within a group in the order of the columns
    ``order`` and then by digest, nulls first. Repeated rows are leaves of their own. Other columns
    are kept, but for ``tree`` and ``at``. Without rows there is no root.
    """
    leaves = leaves.drop("tree", "at")
    placed = stored(_placed(leaves, group, [*order, digest]), "leaves")
    of_groups = _pack_all(placed.select("tree", "at", F.col(digest).alias("digest")))
    roots = of_groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest")
    passes = of_groups + _pack_all(roots)
    top = passes[-1].select(F.lower(F.hex("digest"))).first()
    return Manifest(top and top[0], placed, passes, len(of_groups))


def _descend(packs: list[dict], at: int) -> list[tuple[int, bytes]]:
    """The digit chosen and the other children at every level from a pack's root down, reversed."""
    pack, path = packs[0], []
    digest = pack["digest"]
    for level in reversed(range(pack["height"])):
        digit = at // FANOUT**level % FANOUT
        children = pack["records"][digest]
        digest = children[32 * digit:32 * digit + 32]
        path.append((digit, children[:32 * digit] + children[32 * digit + 32:]))
    return path[::-1]


def _opened(table: pa.Table) -> list[dict]:
    return [{"digest": r["digest"], "height": r["height"], "path": r["path"], "subroot": r["subroot"],
             "records": dict(zip(r["nodes"], r["children"]))} for r in table.to_pylist()]


def _written(path: list[tuple[int, bytes]]) -> bytes:
    return b"".join(bytes([digit, len(others) // 32]) + others for digit, others in path)


def _read(path: bytes) -> Iterator[tuple[int, bytes]]:
    start = 0
    while start < len(path):
        end = start + 2 + 32 * path[start + 1]
        yield path[start], path[start + 2:end]
        start = end


def fold(leaf: bytes, path: list[tuple[int, str]]) -> bytes:
    """The root that a leaf and its proof lead to; siblings are hexadecimal digests in a row."""
    current = leaf.hex()
    for digit, others in path:
        current = sha256((others[:64 * digit] + current + others[64 * digit:]).encode()).hexdigest()
    return bytes.fromhex(current)


ADDED = ("subroot", "root", "proof_sha256", "folded_root", "verified", "proof")


def prove(manifest: Manifest, rows: DataFrame | None = None, *, digest: str = "leaf", with_proof: bool = False) -> DataFrame:
    """Check rows against the manifest: by default all its ``leaves``, or a selection of them.

    Each row's ``digest`` column (any one that the leaves carry, such as a digest of the row as it is now)
    is folded with the row's proof. Adds ``subroot``, ``root``, ``proof_sha256`` (over the siblings' hexadecimal
    digests from the leaf up), ``folded_root`` and ``verified``; with ``with_proof`` also ``proof``, each level's
    position and siblings. A missing digest leads to no root. Digests added are in lowercase hexadecimal.
    """
    rows = (manifest.leaves if rows is None else rows).drop(*ADDED)
    root = manifest.root
    asked = [rows]
    for level in range(1, len(manifest.passes)):
        below = asked[-1]
        if level == manifest.group_passes:
            place = [F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at")]
        else:
            place = ["tree", _above().alias("at")]
        asked.append(below.select(*place).distinct())

    def lead(table: pa.Table, packs: pa.Table) -> pa.Table:
        """Paths of the nodes asked for, one pack below another."""
        opened, found = _opened(packs), []
        for tree, at in zip(table["tree"].to_pylist(), table["at"].to_pylist()):
            own = _descend(opened, at)
            found.append((tree, at, _written(own) + opened[0]["path"], opened[0]["subroot"]))
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        names=["tree", "at", "path", "subroot"])

    def check(table: pa.Table, packs: pa.Table) -> pa.Table:
        opened = _opened(packs)
        above = [(digit, others.hex()) for digit, others in _read(opened[0]["path"])] if opened else []
        tail, found = "".join(others for _, others in above), []
        for at, leaf in zip(table["at"].to_pylist(), table[digest].to_pylist()):
            own = [(digit, others.hex()) for digit, others in _descend(opened, at)]
            proof = sha256(("".join(others for _, others in own) + tail).encode()).hexdigest()
            folded = None if leaf is None else fold(leaf, own + above).hex()
            steps = [f"{digit}:{others}" for digit, others in own + above] if with_proof else None
            found.append((opened[0]["subroot"].hex(), root, proof, folded, folded == root, steps))
        columns = list(zip(*found)) or [()] * len(ADDED)
        kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.list_(pa.string()))
        for name, values, kind in zip(ADDED, columns, kinds):
            table = table.append_column(name, pa.array(values, kind))
        return table

    paths = None
    for level in reversed(range(len(manifest.passes))):
        packs = manifest.passes[level]
        if paths is None:
            packs = packs.withColumn("path", F.lit(b"")).withColumn("subroot", F.lit(None).cast("binary"))
        elif level == manifest.group_passes - 1:
            packs = packs.join(paths.select(F.col("at").alias("tree"), "path"), "tree").withColumn("subroot", F.col("digest"))
        else:
            packs = packs.join(paths, ["tree", "at"])
        meet = lambda side, name, pack: side.withColumn("_pack", pack).groupBy("tree", "_pack")
        pairs = meet(asked[level], "asked", _above()).cogroup(meet(packs, "packs", F.col("at")))
        if level:
            paths = pairs.applyInArrow(lead, "tree long, at long, path binary, subroot binary")
        else:
            schema = rows.withColumn("_pack", F.lit(0).cast("long")).schema
            text = T.StringType()
            for name, kind in zip(ADDED, (text, text, text, text, T.BooleanType(), T.ArrayType(text))):
                schema = schema.add(name, kind)
            return pairs.applyInArrow(check, schema).drop("_pack", "tree", "at", *([] if with_proof else ["proof"]))
