"""Cut a corpus into contiguous shards of equal byte size.

Documents are put in one global order; each shard takes the documents whose middle byte
falls into its share of the total, so shards are contiguous ranges of the order and
differ by no more than about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import free_name, read_table, running_totals

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def _checksum() -> Column:
    return F.coalesce(F.crc32("text"), F.lit(0))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row a shard and its place in the shard, by doc_id order.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 (0 for null),
    shard and slot (gapless from 0).  Rows that tie in doc_id are ordered by checksum and
    size; null ids come last.  A document larger than a shard's share stays whole and may
    leave a neighbour empty.
    """
    rows = docs.select("doc_id", _size().alias("size"), _checksum().alias("text_crc32"))
    order = [F.asc_nulls_last("doc_id"), F.asc("text_crc32"), F.asc("size")]
    placed = running_totals(rows, order, {"bytes_before": F.col("size"), "rows_before": F.lit(1)}, with_peers=False)
    total = rows.agg(F.sum("size")).first()[0] or 1
    middle = F.col("bytes_before") * 2 + F.col("size")
    placed = placed.withColumn("shard", F.least(
        F.lit(shards - 1), F.floor(middle.cast("decimal(38,0)") * shards / F.lit(2 * total))).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their shard, ready to be written with ``partitionBy("shard")``.

    Shards are ranges of one order, so the first key of each shard is enough to place a
    document: texts are not shuffled.  Rows that tie in every key stay in one shard.  All
    columns are kept; one that is called ``shard`` already becomes ``former_shard``.
    """
    place = free_name(docs, "place")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), _checksum().alias("crc"),
                   _size().alias("size"))
    cuts = (assign_shards(docs, shards).filter("shard > 0").groupBy("shard")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"),
                                F.col("text_crc32").alias("crc"), "size")).alias("key"))
            .orderBy("shard").collect())
    shard = F.lit(0)
    for cut in cuts:
        first = F.struct(*(F.lit(cut["key"][name]).cast(kind).alias(name) for name, kind in
                           (("no_id", "boolean"), ("doc_id", docs.schema["doc_id"].dataType),
                            ("crc", "long"), ("size", "long"))))
        shard = F.when(F.col(place) >= first, F.lit(cut["shard"])).otherwise(shard)
    return (docs.withColumn(place, key).withColumnRenamed("shard", free_name(docs, "former_shard"))
            .withColumn("shard", shard.cast("int")).drop(place))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production shard of every document and its place in it."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
