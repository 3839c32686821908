"""Documents cut into contiguous shards of equal size.

Each document begins at the total size of all documents before it. Equal targets cut that line
into shards, so documents keep their order and no shard is off by more than the documents at
its ends. Totals per run of rows give the line (see ``ordering``): no task adds up the corpus.
Everything is DataFrame functions, and texts don't move until shards are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ordering import placed, with_totals_before
from tillroll.llm.stored import stored

#: Bytes that a stored document takes beside its text.
OVERHEAD = 8


def assign_shards(documents: DataFrame, shards: int, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: ``row`` (a struct of the columns ``keep``), ``size``, ``text_crc32``,
    ``shard`` from 0 and ``slot``, its place in the shard from 0.

    The size is the text's bytes and ``OVERHEAD``; a NULL text counts as empty. A document belongs
    to the shard that its middle falls in, so one that is larger than a target can leave a
    neighbouring shard empty. Repeated rows each have a place of their own.
    """
    sized = placed(
        documents.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row_kept"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        )
    )
    total = sized.agg(F.sum("size").alias("total"))
    line = with_totals_before(sized, begins=F.col("size")).crossJoin(F.broadcast(total))
    middle = 2 * F.col("begins") + F.col("size")
    cut = stored(line.withColumn("shard", F.floor(middle * shards / (2 * F.col("total"))).cast("int")), "shards")
    # one row per shard
    firsts = F.broadcast(cut.groupBy("shard").agg(F.min("row").alias("first")))
    return cut.join(firsts, "shard").select(
        F.col("row_kept").alias("row"), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def write_shards(documents: DataFrame, shards: int, path: str, text: str = "text") -> None:
    """Write all columns of ``documents`` to ``path``, in a folder ``shard=N`` for each shard and in
    the order of slots; ``path`` must not exist, and no column may be named ``shard``."""
    found = assign_shards(documents, shards, text, keep=documents.columns)
    in_order = found.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def shard_report(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document."""
    found = assign_shards(documents, shards)
    return found.select(
        "row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
