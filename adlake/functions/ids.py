"""Surrogate keys and event ids.

Dense numbering in a given order is done without moving the data to one task:
a range shuffle sorts the rows across partitions, each partition numbers its
rows locally, and one small table of per-partition counts (one row per
partition, so its size is bounded by the partition count) supplies the offsets.

Event ids are content hashes: the batch id, the whole delivered row and the
row's occurrence number among identical rows of its batch. Loading the same
batch again therefore yields the same ids, and identical lines still get
distinct ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.session import checkpoint_root, stored

_PART = "_adlake_part"
_LOCAL = "_adlake_local"
_BEFORE = "_adlake_before"
_HASH = "_adlake_hash"
#: So many hashes of eight bytes are sent to every executor; more are joined by a shuffle.
_BROADCAST_HASHES = 4_000_000


def number_rows(df: DataFrame, order: list[Column | str], id_col: str,
                start: Column | int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (which must be total).

    With an empty ``order`` the rows keep the order that ``df`` is sorted in.

    ``start`` may be a Column computed from a one-row table (for example the
    largest stored id plus one), joined in as a scalar.
    """
    ordered = df.orderBy(*order) if order else df
    local = (ordered
             .withColumn(_PART, F.spark_partition_id())
             .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)))
    # Partition ids and positions depend on how this one evaluation was
    # partitioned; both branches below must see the same evaluation, so it is
    # written once to the shared checkpoint folder.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint()
    # One row per partition: bounded by the partition count, safe to broadcast.
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_BEFORE))
    numbered = local.join(F.broadcast(offsets), _PART)
    start_col = F.lit(start) if isinstance(start, int) else start
    return numbered.withColumn(
        id_col, (start_col + F.col(_BEFORE) + F.col(_LOCAL)).cast("long")).drop(_PART, _LOCAL, _BEFORE)


def row_fingerprint(columns: list[str]) -> Column:
    """A stable text rendering of a row, with an explicit marker for NULL fields."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0002")) for c in columns])


def uuid_layout(hex32: Column) -> Column:
    """Format 32 hexadecimal digits as 8-4-4-4-12."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def count_identical(rows: DataFrame, columns: list[str], count_col: str) -> DataFrame:
    """Each distinct row once, with the number of its copies.

    A first pass counts rows by a short hash. Rows whose hash is unique have no copy and stay where they
    are; only the others are compared whole, so rows with the same hash by chance stay apart.
    """
    marked = rows.select(*columns, F.xxhash64(*columns).alias(_HASH))
    often = stored(marked.groupBy(_HASH).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(_HASH), "repeated-hashes")
    if often.count() <= _BROADCAST_HASHES:
        often = F.broadcast(often)
    once = marked.join(often, _HASH, "left_anti").select(*columns, F.lit(1).cast("long").alias(count_col))
    more = marked.join(often, _HASH, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
    return once.unionByName(more)


def with_event_ids(events: DataFrame, content_columns: list[str], batch_col: str = "batch_id",
                   id_col: str = "event_id", near: dict[str, Column] | None = None) -> DataFrame:
    """Give every row a stable 36-character id.

    Identical rows are counted and expanded again, numbered 1..n; the id hashes the batch, the row and that number.
    With ``near``, rows that agree in these expressions come to lie together, as a partitioned write
    needs them. They are moved before they get their ids, which are random text and hardly compress.
    """
    cols = [batch_col] + [c for c in content_columns if c != batch_col]
    counted = count_identical(events, cols, "_adlake_n")
    expanded = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_adlake_n").cast("int"))).alias("_adlake_occ"))
    if near:
        expanded = expanded.withColumns(near).hint("rebalance", *near).drop(*near)
    key = F.concat_ws("\u0003", row_fingerprint(cols), F.col("_adlake_occ").cast("string"))
    return (expanded.withColumn(id_col, uuid_layout(F.md5(key))).drop("_adlake_occ")
            .select(id_col, *[c for c in events.columns]))
