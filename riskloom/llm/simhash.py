"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through popcount embeddings.  Cut the 64 bits into segments and
count the ones in each: the Manhattan distance of two such count vectors never exceeds the
number of differing bits.  A first grid of 2-bit segments finds the fingerprints that can
have a partner at all; a second grid of 1-bit segments, where Manhattan and bit distance are
equal, verifies them exactly.  In both grids a fingerprint enters its own cell
and those one step away, so any two at distance 2 meet in the cell between them.  A cell of
the second grid holds at most 65 different fingerprints and links them to their smallest:
groups of thousands of copies never turn into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import free_name, read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2  # the grids step one cell from either side, which covers distance 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    # Bits set per position: count byte values, then spread each value over its bits.
    values = np.stack([np.bincount(hashes[:, i], minlength=256) for i in range(8)])
    ones = values @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return int(np.packbits(ones.ravel() * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segment_counts(fp: Column) -> Column:
    """Ones in each 2-bit segment (0 to 2), as the digits of one base-3 number."""
    ones = [F.bit_count(F.shiftrightunsigned(fp, 2 * i).bitwiseAND(F.lit(3))).cast("long") * F.lit(3**i)
            for i in range(32)]
    return reduce(Column.__add__, ones)


def similar_pairs(prints: DataFrame) -> DataFrame:
    """Links (node, peer) that connect all fingerprints at most two bits apart.

    ``prints`` has one row per different fingerprint, column ``fp``.  Each link joins two
    fingerprints within two bits, and every such pair is connected through links.
    """
    counts, steps = F.col("counts"), [F.lit(3**i) for i in range(32)]
    cells = F.array(counts, *(counts + s for s in steps), *(counts - s for s in steps))
    in_cell = Window.partitionBy("cell")
    candidates = (prints.select("fp", _segment_counts(F.col("fp")).alias("counts"))
                  .select("fp", F.explode(cells).alias("cell"))
                  .withColumns({"low": F.min("fp").over(in_cell), "high": F.max("fp").over(in_cell)})
                  .filter("low < high").select("fp").distinct())
    flips = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    return (candidates.select("fp", F.explode(flips).alias("cell"))
            .withColumn("peer", F.min("fp").over(in_cell))
            .filter("peer < fp").select(F.col("fp").alias("node"), "peer").distinct())


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable member for every node of ``links`` (node, peer; peer < node).

    Alternates two contractions until nothing changes: all neighbours of a node move to
    the smallest of them, first those above the node, then those below.  The number of
    rounds grows with the logarithm of the longest chain.  Returns node, root; the roots
    themselves are not listed.
    """
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select("peer", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("peer")).alias("root"))
        up = (both.join(lowest, "node").filter("peer > node")
              .select(F.col("peer").alias("node"), F.col("root").alias("peer")).distinct())
        lowest = up.groupBy("node").agg(F.min("peer").alias("root"))
        links = (up.join(lowest, "node").filter("peer > root")
                 .select(F.col("peer").alias("node"), F.col("root").alias("peer"))
                 .union(lowest.select("node", "root")).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("peer").alias("root"))
        before = now


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate group of every row: doc_id, fp and component_id.

    Rows link when their fingerprints differ in at most two bits; component_id is the
    smallest doc_id reachable over links, itself included.  Null texts and texts without
    words share fingerprint 0.  Null ids are ignored as long as a group has another.
    """
    rows = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    stars = connected(similar_pairs(prints.select("fp")))
    members = stars.union(stars.select("root", "root").distinct()).withColumnRenamed("node", "fp")
    linked = members.join(prints, "fp")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    groups = (prints.join(linked.join(smallest, "root").select("fp", "smallest"), "fp", "left")
              .select("fp", F.coalesce("smallest", "first").alias("component_id")))
    return rows.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep exactly one document of each group, the one with the smallest doc_id.

    Null ids come last, and rows with one id go by the digest of their text: missing or
    repeated ids never merge documents of different groups.  All columns are kept, whatever
    their names.
    """
    name = free_name(docs, "row_key")
    # Equal keys mean equal texts, hence one group.  As parts of a struct, nulls join nulls.
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.md5("text"))
    prints = (docs.select(key.alias("_key"), fingerprints(F.col("text"), shingle_words).alias("fp"))
              .groupBy("fp").agg(F.min("_key").alias("_key")).checkpoint())
    roots = connected(similar_pairs(prints.select("fp"))).withColumnRenamed("node", "fp")
    kept = (prints.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp").alias("root"))
            .agg(F.min("_key").alias(name)).select(name))
    return docs.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
