"""Token ids in compressed files.

Documents are tokenised in id order and their ids packed into blocks of fixed length.  A block
is coded on its own: an adaptive model starts empty, predicts each id from none, one and two
ids before it, and the mixed prediction drives an arithmetic coder.  Each block carries a
checksum of its ids, so a damaged block is noticed and harms no other.

Python works on all blocks of a segment in step, one vector operation for the same position
in every block.  An id is predicted as one of 19 events: it is the id that last followed the
same two ids, the one that last followed the same single id, or a new one with a certain
number of binary digits, which then follow as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import read_table
from riskloom.llm.vocabularies import (
    WordMemory, bpe_tokenizer, encoded_spaced_words, lots, read_vocabulary, vocabulary_path,
)
from riskloom.session import run_folder

BLOCK_IDS = 4096
# Ids coded together: the more blocks, the fewer vector operations.  A longer document makes a longer segment.
SEGMENT_IDS = 2048 * BLOCK_IDS
REMEMBERED_CHARS = 8_000_000  # of words whose ids a worker keeps, about 150 MB
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
SEGMENT_SCHEMA = ("segment long, id_bytes int, doc_ids array<long>, lengths array<long>, "
                  "blocks array<struct<checksum:long,data:binary>>")
_EVENTS, _SIZES, _SLOTS = 19, 17, 4096
_FULL, _WORD = np.uint64(1 << 32), np.uint64(16)


# Turns event frequencies into running sums; float32 is exact below 2**24.
_SUMS = np.triu(np.ones((_EVENTS, _EVENTS + 1), np.float32), 1)
_FIRST = np.arange(_EVENTS + 1, dtype=np.float32)  # every event counts once from the start


class _Predictor:
    """Event counts and last followers for every block of a segment.

    Counts after two ids weigh nine times, after one id three times those after none.
    """

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(blocks)
        self.counts = [np.zeros((blocks * size, _EVENTS), np.uint16) for size in (1, _SIZES, _SIZES**2)]
        self.followers = [np.zeros(blocks * _SLOTS, np.uint16) for _ in range(2)]
        self.last = self.older = self.size = self.older_size = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cumulative event frequencies per block, and the id that last followed one and two ids."""
        one = self.rows * _SIZES + self.size
        self.at = (self.rows, one, one * _SIZES + self.older_size)
        none, single, double = (counts.take(at, 0) for counts, at in zip(self.counts, self.at))
        sums = (none + single + double).astype(np.float32) @ _SUMS
        sums += _FIRST
        place, mixed = self.rows * _SLOTS, self.last * 40503
        self.slots = (place + (mixed >> 4 & _SLOTS - 1), place + (mixed + self.older * 30011 >> 4 & _SLOTS - 1))
        short, long = (followers.take(slots) for followers, slots in zip(self.followers, self.slots))
        return sums, short, long

    def learn(self, events: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        for weight, counts, at in zip((1, 3, 9), self.counts, self.at):
            counts.reshape(-1)[at * _EVENTS + events] += np.uint16(weight)
        for followers, slots in zip(self.followers, self.slots):
            followers[slots] = ids
        self.last, self.older, self.size, self.older_size = ids, self.last, sizes, self.size


_DIGITS = np.array([n.bit_length() for n in range(1 << 16)])


def _narrow(low, span, cumulative, events, digits, rest):
    """The part of each block's interval that belongs to an event and the digits after it."""
    place = np.arange(0, cumulative.size, _EVENTS + 1) + events
    start, end = cumulative.take(place).astype(np.uint64), cumulative.take(place + 1).astype(np.uint64)
    unit = span // cumulative[:, -1].astype(np.uint64)
    span = unit * (end - start) >> digits
    return low + unit * start + span * rest, span


def _settled(low, span):
    """Blocks whose next 16 bits are fixed; where the interval has become too small, it is cut to fix them."""
    same = (low ^ (low + span)) >> np.uint64(48) == 0
    small = ~same & (span < _FULL)
    if small.any():
        span[small] = -low[small] & (_FULL - np.uint64(1))
    return np.flatnonzero(same | small)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of a (blocks, length) array of 16-bit ids on its own."""
    blocks, length = ids.shape
    model, low, span = _Predictor(blocks), np.zeros(blocks, np.uint64), np.full(blocks, (1 << 63) - 1, np.uint64)
    words, filled = np.zeros((blocks, 3 * length + 8), np.uint16), np.zeros(blocks, np.int64)
    for column in np.ascontiguousarray(ids.T):
        column = column.astype(np.int64)
        cumulative, short, long = model.predict()
        sizes = _DIGITS[column]
        events = np.where(column == long, 18, np.where(column == short, 17, sizes))
        digits = np.where(events < 17, np.maximum(sizes - 1, 0), 0).astype(np.uint64)
        rest = column.astype(np.uint64) & ((np.uint64(1) << digits) - np.uint64(1))
        low, span = _narrow(low, span, cumulative, events, digits, rest)
        while len(ready := _settled(low, span)):
            words[ready, filled[ready]] = low[ready] >> np.uint64(48)
            filled[ready] += 1
            low[ready] <<= _WORD
            span[ready] <<= _WORD
        model.learn(events, column, sizes)
    for _ in range(4):
        words[model.rows, filled] = low >> np.uint64(48)
        filled += 1
        low <<= _WORD
    return [row[:n].tobytes() for row, n in zip(words, filled)]


def decode_blocks(data: list[bytes], length: int) -> np.ndarray:
    """The ids that ``encode_blocks`` coded."""
    blocks = len(data)
    words = np.zeros((blocks, max(map(len, data)) // 2 + 4), np.uint16)
    for row, coded in zip(words, data):
        row[:len(coded) // 2] = np.frombuffer(coded, np.uint16)
    model, low, span = _Predictor(blocks), np.zeros(blocks, np.uint64), np.full(blocks, (1 << 63) - 1, np.uint64)
    code, used = np.zeros(blocks, np.uint64), np.full(blocks, 4)
    for i in range(4):
        code = code << _WORD | words[:, i]
    ids = np.zeros((length, blocks), np.uint16)
    for step in range(length):
        cumulative, short, long = model.predict()
        unit = span // cumulative[:, -1].astype(np.uint64)
        offset = code - low
        aim = np.minimum((offset // unit).astype(np.float32), cumulative[:, -1] - 1)
        events = (cumulative[:, 1:] <= aim[:, None]).view(np.int8).sum(1, np.int8).astype(np.int64)
        digits = np.where(events < 17, np.maximum(events - 1, 0), 0).astype(np.uint64)
        start, end = (cumulative[model.rows, events + i].astype(np.uint64) for i in (0, 1))
        rest = (offset - unit * start) // (unit * (end - start) >> digits)
        new = np.where(events == 0, 0, (np.uint64(1) << digits) | rest).astype(np.int64)
        column = np.where(events == 18, long, np.where(events == 17, short, new)).astype(np.int64)
        low, span = _narrow(low, span, cumulative, events, digits, rest)
        while len(ready := _settled(low, span)):
            code[ready] = code[ready] << _WORD | words[ready, used[ready]]
            used[ready] += 1
            low[ready] <<= _WORD
            span[ready] <<= _WORD
        model.learn(events, column, _DIGITS[column])
        ids[step] = column
    return ids.T


class WordEncoder:
    """Tokenises texts word by word and remembers the ids of words already seen.

    Holds for tokenisers that never join text across a space or line feed.
    """

    def __init__(self, vocabulary: bytes) -> None:
        tokenizer = bpe_tokenizer(vocabulary)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.memory = WordMemory(lambda words: encoded_spaced_words(tokenizer, words, self.dtype),
                                 chars=REMEMBERED_CHARS)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for lot in lots(text.as_py() for text in texts):
            split = [text.replace("\n", " ").split(" ") for text in lot]
            known = self.memory.recall(split)
            for words in split:
                yield np.frombuffer(b"".join(map(known.__getitem__, words)), self.dtype)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(vocabulary)


def _pack(segment: int, doc_ids: list, documents: list[np.ndarray]) -> pa.RecordBatch:
    id_bytes = documents[0].itemsize
    ids = np.concatenate(documents).view("<u2")  # wider ids are coded as two halves
    padded = np.zeros((-(-len(ids) // BLOCK_IDS), BLOCK_IDS), np.uint16)
    padded.ravel()[:len(ids)] = ids
    blocks = [{"checksum": zlib.crc32(row), "data": data} for row, data in zip(padded, encode_blocks(padded))]
    return pa.record_batch({
        "segment": pa.array([segment], pa.int64()), "id_bytes": pa.array([id_bytes], pa.int32()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": pa.array([list(map(len, documents))], pa.list_(pa.int64())),
        "blocks": pa.array([blocks], pa.list_(pa.struct([("checksum", pa.int64()), ("data", pa.binary())])))})


def unpack(lengths: list[int], blocks: list[dict], id_bytes: int = 2) -> list[np.ndarray]:
    """The ids of each document of a segment; fails if a block does not match its checksum."""
    ids = decode_blocks([block["data"] for block in blocks], BLOCK_IDS)
    for number, (row, block) in enumerate(zip(ids, blocks)):
        if zlib.crc32(np.ascontiguousarray(row)) != block["checksum"]:
            raise ValueError(f"block {number} is damaged")
    halves = np.ascontiguousarray(ids).ravel()[:sum(lengths) * id_bytes // 2]
    return np.split(halves.view(f"<u{id_bytes}"), np.cumsum(lengths)[:-1])


def encoded_segments(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, number: int) -> Iterator[pa.RecordBatch]:
    """Segments of the documents (doc_id, text) in ``batches``, numbered from ``number``."""
    doc_ids, documents, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
            doc_ids.append(doc_id)
            documents.append(np.append(ids, ids.dtype.type(END_ID)))
            size += len(documents[-1])
            if size >= SEGMENT_IDS:
                yield _pack(number, doc_ids, documents)
                doc_ids, documents, size, number = [], [], 0, number + 1
    if documents:
        yield _pack(number, doc_ids, documents)


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, vocabulary_file: str) -> None:
    """Tokenise ``docs`` (doc_id, text) in doc_id order and write them to a new folder.

    Each document ends with ``END_ID``.  Null texts are empty documents, null ids come last.
    The folder holds one row per segment; segments are numbered in document order.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_segments(batches, word_encoder(vocabulary.value), TaskContext.get().partitionId() << 32)

    # Sampled sort keys go to the driver, so texts with one id are ordered by their hash.
    order = [F.asc_nulls_last("doc_id"), F.col("_text_hash")]
    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("_text_hash")
     .mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold: doc_id, start (ids before the document), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian 32-bit numbers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents = unpack(row["lengths"], row["blocks"], row["id_bytes"])
                yield pa.record_batch({
                    "segment": pa.array([row["segment"]] * len(documents), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "offset": pa.array(np.cumsum([0, *row["lengths"][:-1]]), pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4")) for ids in documents], pa.int64())})

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.select("segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("ids"))
              .select("segment", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    return (segments.mapInArrow(decode, "segment long, doc_id long, offset long, n_tokens long, ids_crc32 long")
            .join(starts, "segment")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def token_report(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    path = run_folder(spark, "token_files")
    write_token_files(spark, read_table(spark, data_dir, "documents"), path,
                      vocabulary_path(VOCABULARY, vocabulary_file))
    return read_token_files(spark, path)
