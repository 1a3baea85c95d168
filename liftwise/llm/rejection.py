"""Dropping single documents from a corpus without moving the texts of the others.

Different texts may share a doc_id or have none, so a document is known by its
doc_id and a digest of its text. The rejected ones set bits in a filter of fixed
size, which every task holds. Only documents that hit a set bit are compared with
the rejected ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has this many blocks of 2**15 bits: 16 MB at most.
BLOCKS = 1 << 12
BLOCK_BITS = 1 << 15


def identity() -> Column:
    """doc_id and a digest of the text; those without a doc_id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                    F.unhex(F.md5("text")).alias("digest"))


def with_identity(documents: DataFrame, *carry: str) -> DataFrame:
    """text and the carried columns, and as doc_id the document's identity."""
    return documents.select(identity().alias("doc_id"), "text", *carry)


def place_of(document: Column) -> Column:
    return F.pmod(F.xxhash64(document), F.lit(BLOCKS * BLOCK_BITS))


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose identity is not among those that ``rejected`` has as doc_id.

    Repeated rows share their fate, nulls are equal to each other, and columns may have any names.
    """
    block, bits, own = (f"{name}_{uuid4().hex}" for name in ("block", "bits", "rejected"))
    place = place_of(F.col("doc_id"))
    filled = (rejected.select(F.floor(place / BLOCK_BITS).alias(block), (place % BLOCK_BITS).alias("bit"))
              .groupBy(block).agg(F.bitmap_construct_agg("bit").alias(bits)))
    place = place_of(identity())
    bit = (place % BLOCK_BITS).cast("int")
    octet = F.conv(F.hex(F.substring(F.col(bits), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(octet, bit % 8) == 1, F.lit(False))
    tested = documents.join(F.broadcast(filled), F.floor(place / BLOCK_BITS) == F.col(block), "left")
    clean = tested.where(~hit).select(documents.columns)
    ids = rejected.select(F.col("doc_id").alias(own)).distinct()
    spared = tested.where(hit).select(documents.columns).join(ids, identity().eqNullSafe(F.col(own)), "left_anti")
    return clean.unionByName(spared)
