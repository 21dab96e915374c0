"""Remove passages that an earlier document already has.

A passage counts from WINDOW words on. Each window of a document belongs to the block named
by the smallest hash among its short phrases, so equal windows of any two documents meet
in the same block, and neighbouring windows mostly share one. A block holds its windows in
the order of their documents. Runs of windows that an earlier document has become spans,
and spans that touch or overlap at the borders of blocks join into what is removed.

This runs twice. The search goes through all windows with SCREEN bytes of their hashes,
which finds every repeated window and a few others. The proof goes through what was found,
usually a small part of the corpus, with PROOF bytes.

Copies within a slice of input are settled before anything is sent: only the first
document of a slice that has a window sends it. A text copied a million times therefore
reaches its blocks a few times.

Null texts have no words. Words are compared as 64-bit hashes of their bytes, windows as
64-bit hashes of these. Rows that repeat a doc_id are one document; rows without one are
never an earlier document and keep all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlake.llm.staging import stored
from showlake.llm.words import binaries, small_slices, text_bytes, window_hashes, word_hashes

WINDOW = 13
PHRASE = 3
#: Bytes of text whose windows are held in memory together, at some 50 bytes a byte.
SLICE = 6 << 20
#: Bytes of a window's hash in the search, and in the proof of what it found.
SCREEN, PROOF = 3, 8
SEGMENTS = "block int, doc_id bigint, first int, count int, hashes binary"
SPANS = "doc_id bigint, start int, stop int, proven boolean"


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if width < size else values


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs; ``breaks`` is true where a run begins."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.r_[starts, len(breaks)])


def _segment_batch(block, doc, first, count, hashes) -> pa.RecordBatch:
    columns = [pa.array(block), pa.array(doc), pa.array(first, pa.int32()), pa.array(count, pa.int32()), hashes]
    return pa.RecordBatch.from_arrays(columns, ["block", "doc_id", "first", "count", "hashes"])


def _within(spans: list[dict], count: int) -> np.ndarray:
    """Places of the windows that lie in one of the spans."""
    inside = np.zeros(count, bool)
    for span in spans:
        inside[span["start"] : span["stop"] - WINDOW + 1] = True
    return np.flatnonzero(inside)


def _segments(batches: Iterator[pa.RecordBatch], hash_bytes: int) -> Iterator[pa.RecordBatch]:
    """Windows by block, and spans that a document in the same slice has earlier.

    Such a span has no hashes and goes to any block, which passes it on. If batches have a
    column ``spans``, only windows within these count.
    """
    for batch in small_slices(batches, size=SLICE):
        ids = batch.column("doc_id").to_pylist()
        texts = batch.column("text")
        asked = batch.column("spans") if "spans" in batch.schema.names else None
        windows, blocks, docs, places = [], [], [], []
        for i in sorted((i for i in range(len(ids)) if ids[i] is not None), key=ids.__getitem__):
            spans = None if asked is None else asked[i].as_py()
            if asked is not None and not spans:
                continue
            words = word_hashes(text_bytes(texts[i].as_py()).split())
            if len(words) >= WINDOW:
                window = window_hashes(words, WINDOW)
                block = _smallest(window_hashes(words, PHRASE), WINDOW - PHRASE + 1)
                place = np.arange(len(window)) if spans is None else _within(spans, len(window))
                windows.append(window[place])
                blocks.append(block[place])
                docs.append(np.full(len(place), ids[i], np.int64))
                places.append(place)
        if not windows:
            continue
        window, block, doc, place = map(np.concatenate, (windows, blocks, docs, places))
        _, first, which = np.unique(window, return_index=True, return_inverse=True)
        known = doc[first[which]] != doc  # documents come in ascending order
        new_run = np.r_[True, (np.diff(place) != 1) | (np.diff(doc) != 0) | (known[1:] != known[:-1]) | ~known[1:] & (block[1:] != block[:-1])]
        starts, lengths = _runs(new_run)
        sent = ~known[starts]
        data = np.ascontiguousarray(window[~known].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :hash_bytes])
        offsets = np.r_[0, np.cumsum(np.where(sent, lengths * hash_bytes, 0))].astype(np.int32)
        hashes = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        # Blocks may share a number: windows are told apart by their own hashes.
        at = block[starts].astype(np.uint32).view(np.int32)
        yield _segment_batch(at, doc[starts], place[starts], lengths, hashes)


def _as_spans(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows as (doc, start, stop) in words."""
    starts, lengths = _runs(np.r_[True, (np.diff(place) != 1) | (np.diff(doc) != 0)])
    return doc[starts], place[starts], place[starts] + lengths + WINDOW - 1


def _repeats(batches: Iterator[pa.RecordBatch], hash_bytes: int) -> Iterator[pa.RecordBatch]:
    """Spans of windows that an earlier document of the same block has.

    The search also gives the earlier document's windows, since the proof needs both.
    Segments come ordered by block and document. Of the block that a batch ends in, the
    distinct windows seen so far are taken along to the next batch.
    """
    empty = np.empty(0, np.int64)
    old_key, old_doc, old_place, old_block = empty.astype(np.uint64), empty, empty, None
    for batch in batches:
        block, doc, first, count = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        size = pc.binary_length(batch.column(4)).to_numpy(zero_copy_only=False) // hash_bytes
        passed = size == 0
        spans = [(doc[passed], first[passed], first[passed] + count[passed] + WINDOW - 1, np.ones(passed.sum(), bool))]
        if size.sum():
            sent = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, hash_bytes)
            key = np.zeros((len(sent), 8), np.uint8)
            key[:, :hash_bytes] = sent
            row = np.repeat(np.arange(len(size)), size)
            place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            if old_block != block[0]:
                old_key, old_doc, old_place = old_key[:0], old_doc[:0], old_place[:0]
            # The block's number sets apart equal hashes of different blocks in the search.
            number = block[row].astype(np.int64).astype(np.uint64) << np.uint64(32) if hash_bytes < 4 else np.uint64(0)
            keys, docs = np.r_[old_key, key.view("<u8")[:, 0] | number], np.r_[old_doc, doc[row]]
            places = np.r_[old_place, place]
            _, earliest, which = np.unique(keys, return_index=True, return_inverse=True)
            known = docs[earliest[which]] != docs
            if known.any():
                proven = hash_bytes == PROOF
                spans.append((*(found := _as_spans(docs[known], places[known])), np.full(len(found[0]), proven)))
                if not proven:
                    earlier = np.unique(earliest[which[known]])
                    spans.append((*(found := _as_spans(docs[earlier], places[earlier])), np.full(len(found[0]), False)))
            going_on = np.r_[np.full(len(old_key), old_block == block[-1]), block[row] == block[-1]]
            kept = earliest[going_on[earliest]]
            old_key, old_doc, old_place, old_block = keys[kept], docs[kept], places[kept], block[-1]
        doc, start, stop, proven = (np.concatenate(c) for c in zip(*spans))
        if len(doc):
            columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(proven)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stop", "proven"])


def _found(documents: DataFrame, hash_bytes: int) -> DataFrame:
    segments = documents.mapInArrow(lambda batches: _segments(batches, hash_bytes), SEGMENTS)
    in_order = segments.repartition("block").sortWithinPartitions("block", "doc_id")
    return in_order.mapInArrow(lambda batches: _repeats(batches, hash_bytes), SPANS)


def _with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, spans); a document has at most one span for each of its windows.

    Every use sends the texts by doc_id in the same way, so Spark sends them once.
    """
    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return documents.select(F.col("doc_id").cast("bigint"), "text").join(listed, "doc_id", "left")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of words [start, stop) that a document with a smaller doc_id has, too. Spans may overlap."""
    screened = stored(_found(documents.select(F.col("doc_id").cast("bigint"), "text"), SCREEN), "repeated-passages")
    proven = _found(_with_spans(documents, screened.where("not proven")), PROOF)
    return screened.where("proven").unionByName(proven).select("doc_id", "start", "stop")


def remove_repeated(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text); kept words are joined by single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = text_bytes(text).split()
                gone = np.zeros(len(words), bool)
                for span in spans or ():
                    gone[span["start"] : span["stop"]] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept = [words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), binaries(texts).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return _with_spans(documents, repeated_spans(documents)).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
