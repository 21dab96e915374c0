"""Token-id files: each document's ids in a byte-aligned variable-length code.

Layout of a folder that ``write_token_files`` makes:

* ``ranks``: Parquet rows (rank, token_id). Rank 0 is the most frequent id of the corpus.
* ``documents``: Parquet files in ascending doc_id order, one row for each document:
  ``shard`` (number of the file's partition, ascending with doc_id), ``first_token``
  (tokens before the document in its shard), ``n_tokens``, ``control`` and ``data``.

``control`` has two bits for each id, four ids to a byte from the low bits up: how many
bytes follow the first one of its rank. ``data`` has the ranks' bytes without leading
zeros, low byte first. Frequent ids therefore take one byte, and a reader finds all
lengths by looking up whole control bytes in a table of 256 rows.

Nulls count as empty text, which has the end id alone. Documents with the same doc_id
all stay, next to each other, ordered by their ids. An empty table gives empty files.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showlake.llm.pieces import PieceCutter
from showlake.llm.staging import stored
from showlake.llm.words import REMEMBERED_WORDS, binaries, small_slices, text_bytes

#: Bytes of the four ids that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
PLACES = np.arange(4, dtype=np.uint8)

#: Bytes of text that are cut into words at a time.
ENCODED_BYTES = 4 << 20
#: Bytes of ids that are packed or unpacked at a time.
PACKED_BYTES = 2 << 20

DOCUMENTS = "shard int, doc_id bigint, first_token bigint, n_tokens bigint, control binary, data binary"


def _slots(counts: np.ndarray) -> np.ndarray:
    """Where each value's two bits go if every document begins a control byte."""
    fours = -(-counts // 4) * 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(fours) - fours - (np.cumsum(counts) - counts), counts)


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of documents with ``counts`` unsigned 32-bit values each."""
    values = np.ascontiguousarray(values, "<u4")
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    fours = np.zeros(int((-(-counts // 4) * 4).sum()), np.uint8)
    fours[_slots(counts)] = more
    control = (fours.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)).astype(np.uint8)
    ends = np.r_[0, np.cumsum(more + 1, dtype=np.int64)][np.r_[0, np.cumsum(counts)]]
    data = values.view(np.uint8).reshape(-1, 4)[PLACES <= more[:, None]]
    return _cut_at(control, np.r_[0, np.cumsum(-(-counts // 4))]), _cut_at(data, ends)


def _cut_at(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def unpack(control: list[bytes], data: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The values that ``pack`` was given, of all documents in a row."""
    lengths = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].reshape(-1)[_slots(counts)]
    values = np.zeros((len(lengths), 4), np.uint8)
    values[PLACES < lengths[:, None]] = np.frombuffer(b"".join(data), np.uint8)
    return values.reshape(-1).view("<u4")


def taken(values: np.ndarray, counts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists number ``index`` of lists with ``counts`` values each, and their counts."""
    chosen = counts[index]
    shift = (np.cumsum(counts) - counts)[index] - (np.cumsum(chosen) - chosen)
    return values[np.arange(chosen.sum()) + np.repeat(shift, chosen)], chosen


class KnownIds:
    """Ids of strings, each distinct one encoded once; forgotten when full, so memory stays bounded.

    ``encode`` turns a list of strings into all their ids in a row and each one's number of ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kind: np.dtype):
        self._encode, self._kind = encode, kind
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids, self._counts = np.zeros(0, self._kind), np.zeros(0, np.int64)

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self._places) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        places = np.fromiter(map(self._places.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = [distinct[i] for i in unknown.tolist()]
            ids, counts = self._encode(new)
            places[unknown] = np.arange(len(self._places), len(self._places) + len(new))
            self._places.update(zip(new, places[unknown].tolist()))
            self._ids, self._counts = np.r_[self._ids, ids], np.r_[self._counts, counts]
        return taken(self._ids, self._counts, places[coded.indices.to_numpy()])


@lru_cache(2)
def library_encoder(definition: str) -> Callable[[list[str | None]], list[np.ndarray]]:
    """Texts to arrays of ids with the tokenizers library.

    Where white space only separates words, each distinct run of other characters is
    encoded once and remembered, up to a bounded number of them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    kind = np.dtype("<u2" if library.get_vocab_size() <= 1 << 16 else "<u4")
    # Encodes pieces that are cut already.
    bare = Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
    cutter = PieceCutter(definition)

    def ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), kind), np.fromiter(map(len, found), np.int64, len(found))

    def word_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = cutter.are_plain(words)
        other_ids, other_counts = ids(library, list(compress(words, ~plain)))
        if not plain.any():
            return other_ids, other_counts
        pieces = pa.array([*cutter.plain_pieces(list(compress(words, plain))), "\n"])
        found, counts = pieces_known(pieces)
        ends = np.cumsum(counts)[pc.equal(pieces, "\n").to_numpy(zero_copy_only=False)]
        order = np.empty(len(words), np.int64)
        order[np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]] = np.arange(len(words))
        return taken(np.r_[found, other_ids], np.r_[np.diff(ends, prepend=0), other_counts], order)

    def piece_ids(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return ids(bare, ["" if piece == "\n" else piece for piece in pieces])  # a line feed only ends a word

    pieces_known, words_known = KnownIds(piece_ids, kind), KnownIds(word_ids, kind)

    def cut_at(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum(counts)
        return [values[i:j] for i, j in zip((ends - counts).tolist(), ends.tolist())]

    def whole(texts: list[str | None]) -> list[np.ndarray]:
        return cut_at(*ids(library, [text_bytes(t).decode("utf-8") for t in texts]))

    def by_word(texts: list[str | None]) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(binaries([cutter.in_lower_case(text_bytes(t)) for t in texts]).view(pa.string()))
        values, counts = words_known(words.flatten())
        ends = np.r_[0, np.cumsum(counts)][words.offsets.to_numpy()]
        return cut_at(values, np.diff(ends))

    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in json.loads(definition)["added_tokens"])
    both, one, other, spaced = [i.tolist() for i in whole(["a b", "a", "b", " a\n"])]
    return by_word if plain and both == one + other and spaced == one else whole


def encode(documents: DataFrame, definition: str, end_id: int | None) -> DataFrame:
    """(doc_id, ids): each document's ids and the end id, in two bytes each if the vocabulary allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        for batch in small_slices(batches, size=ENCODED_BYTES):
            ids = encoder(batch.column("text").to_pylist())
            end = np.array([] if end_id is None else [end_id], ids[0].dtype)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binaries([np.r_[i, end].tobytes() for i in ids])], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def count_ids(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each id occurs in all documents: (token_id, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in small_slices(batches, "ids"):
            new = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], ["token_id", "n"])

    return encoded.select("ids").mapInArrow(run, "token_id bigint, n bigint").groupBy("token_id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int | None = None) -> None:
    """Encode all documents (doc_id, text) and write them under ``path``, a new folder.

    ``definition`` is a tokenizer's JSON text; ``end_id`` closes each document. Texts are
    encoded once; their ids are kept in the scratch folder while they are counted. The
    counts, at most one row for each entry of the vocabulary, come to Spark's driver.
    """
    spark = documents.sparkSession
    kind = library_encoder(definition)([""])[0].dtype
    encoded = stored(encode(documents, definition, end_id), "token-ids")
    counts = count_ids(encoded, kind).collect()
    by_rank = [r["token_id"] for r in sorted(counts, key=lambda r: (-r["n"], r["token_id"]))]
    rank_rows = spark.createDataFrame(list(enumerate(by_rank)), "rank int, token_id bigint")
    rank_rows.coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in small_slices(batches, "ids", PACKED_BYTES):
            ids = batch.column("ids").to_pylist()
            lengths = np.array([len(i) // kind.itemsize for i in ids])
            control, data = pack(rank_of[np.frombuffer(b"".join(ids), kind)], lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), shard, np.int32)),
                    batch.column("doc_id"),
                    pa.array(before + np.cumsum(lengths) - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    control,
                    data,
                ],
                ["shard", "doc_id", "first_token", "n_tokens", "control", "data"],
            )
            before += int(lengths.sum())

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, DOCUMENTS).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder: doc_id, start, n_tokens, token_ids and ids_crc32.

    ``start`` counts the ids of all documents before; ``token_ids`` is binary with
    little-endian unsigned 32-bit ids, and ``ids_crc32`` its checksum.
    """
    ranks = spark.read.schema("rank int, token_id bigint").parquet(f"{path}/ranks").orderBy("rank").collect()
    by_rank = np.array([r["token_id"] for r in ranks], "<u4")
    stored = spark.read.schema(DOCUMENTS).parquet(f"{path}/documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "data", PACKED_BYTES):
            counts = batch.column("n_tokens").to_numpy()
            all_ids = by_rank[unpack(batch.column("control").to_pylist(), batch.column("data").to_pylist(), counts)].tobytes()
            ends = np.cumsum(counts) * 4
            ids = [all_ids[start:stop] for start, stop in zip((ends - counts * 4).tolist(), ends.tolist())]
            kept = [batch.column(c) for c in ("shard", "doc_id", "first_token", "n_tokens")]
            crc = pa.array([zlib.crc32(i) for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*kept, binaries(ids), crc], ["shard", "doc_id", "first_token", "n_tokens", "token_ids", "ids_crc32"]
            )

    # One row for each written partition.
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    decoded = stored.mapInArrow(
        run, "shard int, doc_id bigint, first_token bigint, n_tokens bigint, token_ids binary, ids_crc32 bigint"
    )
    return decoded.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "token_ids", "ids_crc32"
    )
