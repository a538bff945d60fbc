"""Deal documents into blocks that one task can hold, for operators that compare all texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a block in a small table.
SMALLEST_BLOCK = 2 << 20


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def number_of_blocks(size: int) -> int:
    """Blocks for ``size`` bytes of text: they hold about 7 MB each at 1 GB, 16 MB at 50 GB and 70 MB at 100 TB.

    Blocks exchange rows with each other. If they did not grow with the table,
    the rows would grow with its square and carry less and less each.
    """
    return int((size / SMALLEST_BLOCK) ** 0.8) + 1


def deal_into_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with the number of their block, ``_block``.

    The text is part of the hash, so that rows with the same id, or none, are
    spread too.
    """
    return docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
