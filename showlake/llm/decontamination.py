"""Find and remove passages of benchmark items in documents.

All items go into one suffix automaton over their words. A document's words are streamed
through it; at every word the automaton knows the longest run of words up to there that
some item has, too. Runs of at least WINDOW words are leaks, as are whole items that are
shorter than that.

Words are runs of letters and digits without regard to A-Z or a-z; all characters beyond
ASCII belong to words. Null texts have none. Items without an item_id mark words, but are
not listed. Items with the same item_id count as one. Rows of documents are treated alone.

An automaton takes BLOCK_WORDS words of items, so its size is bounded. More items than
that make several blocks, and each block scans the documents once; between the scans only
the documents with leaks are kept. Long items are cut into overlapping pieces, which have
the same windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.llm.staging import stored
from showlake.llm.words import PLAIN, binaries, plain_words, small_slices, text_bytes

WINDOW = 10
#: Words of items in one automaton, about; it takes some 500 bytes a word.
BLOCK_WORDS = 200_000
PIECE_WORDS = 2_000
#: Documents with a larger share of leaked words are dropped whole.
MOST_LEAKED = 0.5

SPANS = "array<struct<start: int, stop: int>>"
FOUND = f"doc_id bigint, text_key bigint, n_words bigint, spans {SPANS}, items array<string>"


class ItemAutomaton:
    """Suffix automaton of several word sequences, given as (item_id, words)."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.size, self.link, self.edges = [0], [-1], [{}]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Under each state, the items that have a window (or end, if shorter) there: {length: items}.
        self.ending: dict[int, dict[int, set[str | None]]] = {}
        for item, words in items:
            length, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.edges[state][word]
                while self.size[self.link[state]] >= length:
                    state = self.link[state]
                if at >= length:
                    self.ending.setdefault(state, {}).setdefault(length, set()).add(item)
        self.least = [window] * len(self.size)  # the shortest match that counts in a state
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.least[state] = min(self.least[self.link[state]], *self.ending.get(state, [window]))

    def _new(self, size: int, link: int, edges: dict[bytes, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state for the sequences of ``target`` that go through ``state``, no longer ones."""
        if self.size[target] == self.size[state] + 1:
            return target
        short = self._new(self.size[state] + 1, self.link[target], dict(self.edges[target]))
        self.link[target] = short
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.edges[last]:  # an earlier item goes on alike
            return self._split(last, word, self.edges[last][word])
        new = self._new(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.edges[last][word])
        return new

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans [start, stop) of words inside windows of items, and these items."""
        edges, link, size, least = self.edges, self.link, self.size, self.least
        known, spans, items = edges[0], [], set()
        state = length = 0
        for stop, word in enumerate(words, 1):
            if word not in known:
                state = length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                length = size[state]
            state = edges[state][word]
            length += 1
            if length >= least[state]:
                longest, at = 0, state
                while at > 0:
                    for window, found in self.ending.get(at, {}).items():
                        if window <= length:
                            longest = max(longest, window)
                            items |= found
                    at = link[at]
                if longest:
                    start = stop - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, stop))
        return spans, items


def item_pieces(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, words, n): the items' words, joined by spaces, in pieces of bounded length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = plain_words(text_bytes(text))
                starts = range(0, max(1, len(words) - window + 1), PIECE_WORDS) if words else ()
                pieces = [words[i : i + PIECE_WORDS + window - 1] for i in starts]
                columns = [pa.array([item] * len(pieces), pa.string()), binaries([b" ".join(p) for p in pieces]), pa.array(map(len, pieces), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "n"])

    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    return rows.mapInArrow(run, "item_id string, words binary, n bigint").distinct()


def _scan(documents: DataFrame, items: list[tuple[str | None, bytes]], window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton([(item, bytes(words).split()) for item, words in items], window)
        for batch in small_slices(batches):
            counts, spans, found = [], [], []
            for text in batch.column("text").to_pylist():
                words = plain_words(text_bytes(text))
                leaked, by = automaton.leaks(words)
                counts.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in leaked])
                found.append(sorted(by - {None}))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            columns = [*(batch.column(c) for c in ("doc_id", "text_key")), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "spans", "items"])

    keyed = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(run, FOUND)


def _covered(spans: Column | str) -> Column:
    """Number of words in spans that may overlap."""
    add = lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["stop"] - F.greatest(s["start"], seen["upto"]), F.lit(0))).alias("n"),
        F.greatest(s["stop"], seen["upto"]).alias("upto"),
    )
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(F.array_sort(spans), zero, add, lambda seen: seen["n"].cast("bigint"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, spans of leaked words, and items.

    ``text_key`` tells apart documents that share a doc_id; ``items`` has the item_ids as
    text, in order.
    """
    pieces = stored(item_pieces(benchmark, window), "benchmark-items")
    blocks = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // block_words)
    of_block = F.pmod(F.xxhash64("item_id", "words"), F.lit(max(1, blocks)))

    def scan(block: int) -> DataFrame:
        items = pieces.where(of_block == block).select("item_id", "words").collect()  # about block_words words
        return _scan(documents, [tuple(i) for i in items], window)

    found = scan(0)
    if blocks > 1:
        key = ["doc_id", "text_key"]
        more = [stored(scan(b).where(F.size("spans") > 0).select(*key, "spans", "items"), "leaks") for b in range(1, blocks)]
        joined = reduce(DataFrame.unionByName, more).groupBy(*key).agg(
            F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items")
        ).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})  # a row for each block at most
        same = found["doc_id"].eqNullSafe(joined["_doc_id"]) & (found["text_key"] == joined["_text_key"])
        both = lambda own, other: F.concat(own, F.coalesce(other, F.array().cast(found.schema[own].dataType))).alias(own)
        found = found.join(joined, same, "left").select(*key, "n_words", both("spans", "more_spans"), both("items", "more_items"))
    return found.select(
        "doc_id", "text_key", "n_words", _covered("spans").alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items")
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from each span's first to its last word."""
    data = text_bytes(text)
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(PLAIN))]
    kept, upto = [], 0
    for start, stop in sorted(spans):
        kept.append(data[upto : max(upto, places[start][0])])
        upto = max(upto, places[stop - 1][1])
    return b"".join([*kept, data[upto:]]).decode("utf-8")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_leaked: float = MOST_LEAKED) -> DataFrame:
    """The documents without leaked passages; those with too large a share of them are dropped."""
    leaks = find_leaks(documents, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans", (F.col("n_hit") / F.col("n_words")).alias("_share")
    ).distinct()
    same = F.col("_d.doc_id").cast("bigint").eqNullSafe(F.col("_id")) & (F.xxhash64("_d.text") == F.col("_key"))
    kept = documents.alias("_d").join(leaks.alias("_l"), same, "left").where(F.coalesce("_l._share", F.lit(0)) <= most_leaked)
    cut = F.udf(lambda text, spans: without_spans(text, spans) if spans else text, "string", useArrow=True)
    text = cut("_d.text", "_l.spans").alias("text")
    return kept.select(*[text if c == "text" else F.col(f"_d.`{c}`") for c in documents.columns])
