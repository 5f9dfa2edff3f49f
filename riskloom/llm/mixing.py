"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled, repeatable order.  A document's
virtual finish time is the source's cumulative word count up to it, divided by the
source's target; a source may be passed several times.  All queues are merged by a
global sort on finish time and cut where the running word count reaches the budget, so
every prefix of the mix already has the wanted proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import free_name, read_table, running_totals, word_count

SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_ratio: float,
                   max_passes: int) -> DataFrame:
    """Split the word budget over sources by weight, none above ``max_passes`` times its size.

    ``sizes`` has one row per source: source, source_size.  Sources in code-point order
    (null last) take ``weights`` in turn, repeating.  What capped sources cannot take is
    reshared by weight: with sources sorted by cap per unit of weight, the level at which
    the budget is used up follows from running sums.
    Adds weight, target and source_start (the words of all sources before it).
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy("_fill", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    return (
        sizes
        .withColumn("weight", weight)
        .withColumn("source_start", F.coalesce(
            F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_cap", F.col("source_size") * float(max_passes))
        .withColumn("_fill", F.col("_cap") / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * float(budget_ratio)
                    - F.coalesce(F.sum("_cap").over(by_fill), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(by_fill), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
        .withColumn("_level", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
        .select("source", "source_size", "source_start", "weight", "target")
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget_ratio: float = 1.0,
             max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns doc_id, source, mix_key, size (words), source_size, target (the source's
    word target) and copies (0 to ``max_passes``), one row per row of ``docs``.  Rows
    alike in doc_id, source and text share one decision.  Null texts and texts without
    words have size 0.  The result depends on the rows and the seed only.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "source", "text", F.lit(seed)).alias("mix_key"))
    order = [F.asc_nulls_last("source"), F.asc("mix_key"), F.asc_nulls_last("doc_id")]
    queues = running_totals(rows, order, {"served": F.col("size")}, with_peers=True)
    sources = source_targets(queues.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget_ratio, max_passes).withColumnRenamed("source", "_source")
    queued = (queues.join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("served", F.col("served") - F.col("source_start"))
              .withColumn("passes", F.greatest(F.lit(1), F.ceil(F.col("target") / F.col("source_size"))))
              .withColumn("passes", F.coalesce(F.least("passes", F.lit(max_passes)), F.lit(1)).cast("int"))
              .select("doc_id", "source", "mix_key", "size", "served", "source_size", "target", "passes"))

    def finish(done):
        """Virtual finish time of a document after ``done`` full passes of its source."""
        return F.when(F.col("target") > 0, (done * F.col("source_size") + F.col("served")) / F.col("target")
                      ).otherwise(F.lit(1.0))

    turns = (queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
             .select(finish(F.col("turn")).alias("finish"), "mix_key", "turn", "size"))
    merged = running_totals(turns, [F.asc("finish"), F.asc("mix_key"), F.asc("turn")],
                            {"mixed": F.col("size")}, with_peers=True)
    budget = F.floor(F.lit(queues.agg(F.sum("size")).first()[0] or 0) * float(budget_ratio))
    # The mix is a prefix of the merged order, so its last row tells for any copy whether it is in.
    last = (merged.filter(F.col("mixed") <= budget)
            .agg(F.max(F.struct("finish", "mix_key", "turn")).alias("last")).first()["last"])
    if last is None:
        copies = F.lit(0)
    else:
        cut = F.struct(F.lit(last["finish"]).alias("finish"), F.lit(last["mix_key"]).cast("long").alias("mix_key"),
                       F.lit(last["turn"]).alias("turn"))
        copies = F.size(F.filter(F.sequence(F.lit(0), F.col("passes") - 1), lambda turn: F.struct(
            finish(turn).alias("finish"), F.col("mix_key"), turn.alias("turn")) <= cut))
    return queued.select("doc_id", "source", "mix_key", "size", "source_size", "target",
                         copies.alias("copies"))


def mix_documents(docs: DataFrame, seed: int = 7, **settings) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` repeated as often as the mix takes it.

    All columns are kept, whatever their names.
    """
    key, copies = free_name(docs, "mix_key"), free_name(docs, "copies")
    plan = (plan_mix(docs, seed=seed, **settings).filter("copies > 0")
            .select(F.col("mix_key").alias(key), F.col("copies").alias(copies)).dropDuplicates([key]))
    return (docs.withColumn(key, F.xxhash64("doc_id", "source", "text", F.lit(seed))).join(plan, key)
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(key, copies))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the production mix takes of every document, in words, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
