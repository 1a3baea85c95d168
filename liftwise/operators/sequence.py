"""Ordered per-key sequences without one task per key.

A well's cycles form an ordered sequence, and most operators here look a fixed
number of rows ahead or back. ``Window.partitionBy(key)`` would put a whole key
into one task, and a single well may hold a large share of all rows. These
helpers avoid that:

* :func:`with_positions` numbers the rows of every key 0, 1, ... in order. The
  data is range-partitioned on (key, order), so a large key is split over many
  tasks; a small table of per-partition row counts (at most one row per
  partition and key) turns local row numbers into positions.
* :func:`block_window` cuts every key into blocks of ``block_size`` positions
  and copies the few rows a frame needs across each block edge, so that a
  window partitioned by (key, block) sees every row it needs while no block
  holds more than ``block_size`` rows plus the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.session import job_folder
from liftwise.sources.tables import saved

POS = "pos"
SEQ_LEN = "seq_len"
BLOCK = "_block"
OWN = "_own"

# Rows per window block; a block is sorted and scanned by one task.
DEFAULT_BLOCK_SIZE = 1 << 18

# The chunk table has at most (range partitions + keys) rows of four small
# values. It is broadcast while it has at most this many rows (about 100 MB);
# beyond that a shuffle join is used.
CHUNK_BROADCAST_ROWS = 2_000_000

_LOCAL_BITS = 33


def broadcast_small(df: DataFrame) -> DataFrame:
    """``df`` marked to be broadcast, if it has no more rows than the limit.

    A list of wells is small, but Spark may take it for large when it was made from a
    large table. It then shuffles the rows it is joined to by well, and a task gets whole wells.
    """
    return F.broadcast(df) if df.count() <= CHUNK_BROADCAST_ROWS else df


def with_positions(df: DataFrame, key: str, order: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``pos`` (0-based rank within ``key`` by ``order``) and ``seq_len`` (rows of the key).

    ``key`` must not be NULL. Rows equal in key and order get adjacent
    positions; exact copies are interchangeable, other ties are broken by a
    hash of the row.
    """
    # A hash of the whole row breaks ties of the order columns, so a retried
    # task numbers rows exactly as the first attempt did; the row's position in
    # the input then tells identical copies apart, so that even a key made of
    # many copies of one row is split over several range partitions.
    cols = [key, *order, "_tie", "_seq"]
    with_tie = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns])).withColumn(
        "_seq", F.monotonically_increasing_id())
    # Without an explicit count the range partitions follow
    # spark.sql.shuffle.partitions and adaptive execution may merge small
    # neighbours; a merged task still holds one contiguous key range.
    ranged = (with_tie.repartitionByRange(int(partitions), *cols) if partitions
              else with_tie.repartitionByRange(*cols)).sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    # The chunk counts and the rows must come from one and the same range
    # partitioning: two exchanges would each sample their own bounds. The
    # tagged rows are therefore written once, to the shared folder, and read by
    # both branches; the counts read the key and two numbers only.
    tagged = saved(ranged.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_loc"),
    ).drop("_mid", "_tie", "_seq"), job_folder(df.sparkSession, "positions"))

    # One row per partition and key: how many rows it holds and where they start.
    chunks = tagged.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_loc").alias("_first"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "_pid", key, "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(key)).alias(SEQ_LEN),
    )
    joined = tagged.join(broadcast_small(chunks), ["_pid", key])
    return joined.withColumn(POS, F.col("_before") + F.col("_loc") - F.col("_first")).drop(
        "_pid", "_loc", "_first", "_before")


def block_window(df: DataFrame, key: str, back: int = 0, ahead: int = 0,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, Window]:
    """Prepare ``df`` (with ``pos``) for frames reaching ``back`` rows back and ``ahead`` rows ahead.

    Returns the rows with their edge copies and the window to use. Evaluate
    window expressions over it, then keep ``col('_own')`` rows only.
    """
    if back > block_size or ahead > block_size:
        raise ValueError("a frame may not reach past a whole block")
    blk = F.floor(F.col(POS) / F.lit(block_size)).cast("long")
    off = F.col(POS) - blk * F.lit(block_size)
    homes = [F.struct(blk.alias("b"), F.lit(True).alias("o"))]
    if ahead:
        # The first rows of a block are also the lookahead of the previous block.
        homes.append(F.when((off < F.lit(ahead)) & (blk > 0),
                            F.struct((blk - 1).alias("b"), F.lit(False).alias("o"))))
    if back:
        # The last rows of a block are also the history of the next block.
        homes.append(F.when(off >= F.lit(block_size - back),
                            F.struct((blk + 1).alias("b"), F.lit(False).alias("o"))))
    home = F.explode(F.array_compact(F.array(*homes))).alias("_home")
    spread = df.select("*", home).select(
        "*", F.col("_home.b").alias(BLOCK), F.col("_home.o").alias(OWN)).drop("_home")
    return spread, Window.partitionBy(key, BLOCK).orderBy(POS)
