"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Words are hashed to embeddings; filters one, two and three words wide run over the text,
each keeps its strongest response, and a logistic layer weighs these. A score depends on
the text alone.

All labelled documents are used. They are dealt into shards. In each round every shard
trains a copy of the network on its documents, and Spark averages what the copies changed,
so the work spreads over the cluster and the network's size does not follow the labels.
A fifth of the documents is kept out of training: the score is shifted so that SCORE_LIMIT
separates these best, and a limit is set for each language that has enough of them.

Null and empty texts score as a text of unknown words. Without labels of both kinds, all
scores are 0. Nulls in ``label`` rows are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.llm.staging import unused
from showlake.llm.words import Remembered, binaries, small_slices, text_bytes

SCORE_LIMIT = 0.3
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 12
#: Most embeddings that a network has; words that share a bucket share one.
BUCKETS = 1 << 17
#: Bits in which the labelled documents' ids are marked; a power of two.
ID_BITS = 1 << 25
#: Embeddings whose copies are averaged together.
BLOCK = 256
#: Labelled documents in a shard, about.
SHARD_ROWS = 5000
#: A word has an embedding if so many labelled documents contain its bucket.
LEAST_DOCUMENTS = 3
ROUNDS = 8
#: Logits are counted in steps of this size to find the best limit.
STEP = 0.01
PUNCTUATION = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»„“”‘’…¡¿–—"


def _bucket(word: bytes) -> int:
    plain = word.decode("utf-8").lower().strip(PUNCTUATION)
    return xxhash.xxh3_64_intdigest(plain) % BUCKETS


_buckets = Remembered(_bucket, 1 << 17)


@dataclass
class Network:
    """``rows``: embedding row of a bucket; row 0 stands for all other words."""

    rows: dict[int, int] = field(default_factory=dict)
    embeddings: np.ndarray = field(default_factory=lambda: np.zeros((1, SIZE), np.float32))
    filters: dict[int, np.ndarray] = field(default_factory=dict)  # by width: (width, SIZE, FILTERS)
    biases: dict[int, np.ndarray] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    bias: float = -np.inf
    limits: dict[str, float] = field(default_factory=dict)  # score limit by language

    def scorer(self):
        """A function from a text to its logit; each filter is applied to each word beforehand."""
        if not len(self.weights):
            return lambda text: self.bias
        tables = [
            np.hstack([self.embeddings @ self.filters[w][i] for w in WIDTHS if w > i]).astype(np.float32)
            for i in range(max(WIDTHS))
        ]
        bias = np.concatenate([self.biases[w] for w in WIDTHS])
        rows = Remembered(lambda word: self.rows.get(_bucket(word), 0))

        def score(text: str | None) -> float:
            words = text_bytes(text).split()
            ids = np.zeros(len(words) + 4, np.int32)  # unknown words on both sides
            ids[2:-2] = np.fromiter(map(rows.__getitem__, words), np.int32, len(words))
            # Further unknown words next to two others change no maximum.
            unknown = ids == 0
            ids = ids[~(unknown & np.r_[False, unknown[:-1]] & np.r_[False, False, unknown[:-2]])] if len(ids) > 4 else ids
            ids = np.r_[ids, 0, 0]
            count = len(ids) - 2
            found = tables[0][ids[:count]]
            for i in (1, 2):
                found[:, -tables[i].shape[1] :] += tables[i][ids[i : count + i]]
            return float(np.maximum(found.max(0) + bias, 0) @ self.weights + self.bias)

        return score


def _start(words: int, seed: int = 7) -> dict[str, np.ndarray]:
    """An untrained network's parameters: ``e`` has the embeddings, row 0 for unknown words."""
    rng = np.random.default_rng(seed)
    p = {"e": rng.normal(0, 0.1, (words + 1, SIZE)), "v": np.full(len(WIDTHS) * FILTERS, 0.5), "c": np.array([-1.0])}
    p["v"][::2] *= -1
    for w in WIDTHS:
        p[f"f{w}"], p[f"b{w}"] = rng.normal(0, 0.3, (w, SIZE, FILTERS)), np.zeros(FILTERS)
    p["e"][0] = 0
    return {k: x.astype(np.float32) for k, x in p.items()}


def _train(p: dict[str, np.ndarray], texts: list[np.ndarray], labels: np.ndarray, balance: float, seed: int) -> np.ndarray:
    """One round of Adam on the mean logistic loss, over batches of 32 documents, in place.

    Texts are embedding rows. Returns which embeddings the round changed.
    """
    documents = [np.r_[0, 0, t] for t in texts]  # with the next one's, unknown words on both sides
    first, second = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    changed = np.zeros(len(p["e"]), bool)
    order = np.random.default_rng(seed).permutation(len(documents))
    for step, chosen in enumerate(np.array_split(order, max(1, len(order) // 32)), 1):
        ids = np.concatenate([*(documents[i] for i in chosen), [0, 0]])
        starts = np.cumsum([0, *(len(documents[i]) for i in chosen)])
        x, n, pooled, tops = p["e"][ids], len(ids) - 2, [], []
        for w in WIDTHS:
            out = sum(x[i : n + i] @ p[f"f{w}"][i] for i in range(w))
            top = np.array([a + out[a:b].argmax(0) for a, b in zip(starts, starts[1:])])
            tops.append(top)
            pooled.append(out[top, np.arange(FILTERS)] + p[f"b{w}"])
        pooled = np.hstack(pooled)
        active = np.maximum(pooled, 0)
        y = labels[chosen]
        error = 1 / (1 + np.exp(-(active @ p["v"] + p["c"][0]))) - y
        error = (error * np.where(y == 1, balance, 1) / len(chosen)).astype(np.float32)
        grads = {"v": active.T @ error, "c": np.array([error.sum()])}
        back = error[:, None] * p["v"] * (pooled > 0)
        touched, parts = [], []
        for k, w in enumerate(WIDTHS):
            part, top = back[:, k * FILTERS : (k + 1) * FILTERS], tops[k]
            grads[f"b{w}"], grads[f"f{w}"] = part.sum(0), np.zeros_like(p[f"f{w}"])
            for i in range(w):
                grads[f"f{w}"][i] = np.einsum("dfe,df->ef", x[top + i], part)
                touched.append(ids[top + i].ravel())
                parts.append((part[:, :, None] * p[f"f{w}"][i].T).reshape(-1, SIZE))
        # Only embeddings that won somewhere move.
        rows, at = np.unique(np.concatenate(touched), return_inverse=True)
        grads["e"] = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(grads["e"], at, np.concatenate(parts))
        grads["e"][rows == 0] = 0
        changed[rows] = True
        for k, g in grads.items():
            here = rows if k == "e" else slice(None)
            g = g + 1e-4 * p[k][here]
            first[k][here] += 0.1 * (g - first[k][here])
            second[k][here] += 0.01 * (g * g - second[k][here])
            rate = 0.01 * (first[k][here] / (1 - 0.9**step)) / (np.sqrt(second[k][here] / (1 - 0.99**step)) + 1e-8)
            p[k][here] -= rate.astype(np.float32)
    return changed


def _averaged_round(
    shards: DataFrame, known: np.ndarray, p: dict[str, np.ndarray], balance: float, number: int
) -> dict[str, np.ndarray]:
    """Train on every shard from ``p``; each parameter becomes the mean of the copies that changed it.

    Copies travel in blocks of rows, as the numbers of the rows and their values.
    """
    others = [k for k in p if k != "e"]
    sizes = np.cumsum([p[k].size for k in others])
    lines = -(-int(sizes[-1]) // SIZE)  # the other parameters, cut into rows as long as an embedding

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, texts, labels = _rows_of(known), [], []
        for batch in batches:
            texts += [row[w] for w in _lists(batch.column("words"))]
            labels += batch.column("label").to_pylist()
        if texts:
            own = {k: x.copy() for k, x in p.items()}
            changed = np.flatnonzero(_train(own, texts, np.array(labels, np.float32), balance, number))
            rest = np.resize(np.concatenate([own[k].ravel() for k in others]), (lines, SIZE))
            rows = np.r_[np.arange(-lines, 0), changed].astype("<i4")
            values = np.vstack([rest, own["e"][changed]]).astype("<f4")
            blocks, starts = np.unique(rows // BLOCK, return_index=True)
            cut = [[part.tobytes() for part in np.split(x, starts[1:])] for x in (rows, values)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks), *map(binaries, cut)], ["block", "rows", "values"])

    def mean(copies: pa.Table) -> pa.Table:
        rows, values = (b"".join(copies.column(c).to_pylist()) for c in ("rows", "values"))
        found, at, count = np.unique(np.frombuffer(rows, "<i4"), return_inverse=True, return_counts=True)
        sums = np.zeros((len(found), SIZE))
        np.add.at(sums, at, np.frombuffer(values, "<f4").reshape(-1, SIZE))
        means = (sums / count[:, None]).astype("<f4")
        return pa.table({"rows": binaries([found.tobytes()]), "values": binaries([means.tobytes()])})

    copies = shards.mapInArrow(run, "block int, rows binary, values binary")
    means = copies.groupBy("block").applyInArrow(mean, "rows binary, values binary").toArrow()
    rows = np.frombuffer(b"".join(means.column("rows").to_pylist()), "<i4")
    values = np.frombuffer(b"".join(means.column("values").to_pylist()), "<f4").reshape(-1, SIZE)
    embeddings, rest = p["e"].copy(), np.zeros((lines, SIZE), np.float32)
    embeddings[rows[rows >= 0]] = values[rows >= 0]
    rest[rows[rows < 0]] = values[rows < 0]
    parts = np.split(rest.ravel()[: sizes[-1]], sizes[:-1])
    return {"e": embeddings} | {k: x.reshape(p[k].shape) for k, x in zip(others, parts)}


def _lists(column: pa.Array) -> list[np.ndarray]:
    """An Arrow column of number lists as arrays."""
    ends = column.offsets.to_numpy()
    return np.split(column.flatten().to_numpy(), ends[1:-1] - ends[0]) if len(column) else []


def _rows_of(known: np.ndarray) -> np.ndarray:
    """The embedding row of every bucket, 0 for those without one."""
    row = np.zeros(BUCKETS, np.int32)
    row[known] = np.arange(1, len(known) + 1)
    return row


def _mostly_labelled(documents: DataFrame, marked: DataFrame) -> DataFrame:
    """The labelled documents and few others, found without moving any text.

    Every labelled id sets a bit, chosen by its hash, and only documents whose bit is set
    stay. The bits are sent to all tasks; they take the same room for any number of labels.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    bits = marked.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(_place % 64))")).alias("_bits"))
    is_set = F.expr("_place div 64 = _word and bit_get(_bits, int(_place % 64)) = 1")
    return documents.withColumn("_place", place).join(F.broadcast(bits), is_set, "left_semi").drop("_place")


def labelled_words(documents: DataFrame, marked: DataFrame, shards: int) -> DataFrame:
    """Every document in ``marked``: (doc_id, label, lang, words), words as buckets, dealt into shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            split = (text_bytes(t).split() for t in batch.column("text").to_pylist())
            words = [np.fromiter(map(_buckets.__getitem__, w), np.int32, len(w)) for w in split]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, pa.list_(pa.int32()))], ["doc_id", "lang", "words"])

    texts = _mostly_labelled(documents.select("doc_id", "lang", "text"), marked)
    words = texts.mapInArrow(run, "doc_id bigint, lang string, words array<int>")
    # Texts and labels are dealt out together, so the words are moved only once and the shards stay.
    both = words.select("doc_id", F.struct("lang", "words").alias("text"), F.lit(None).cast("int").alias("label")).unionByName(
        marked, allowMissingColumns=True)
    met = both.repartition(shards, "doc_id").groupBy("doc_id").agg(
        F.collect_list("text").alias("texts"), F.collect_list("label").alias("labels"))
    pairs = met.select("doc_id", "texts", F.explode("labels").alias("label")).select("doc_id", "label", F.inline("texts"))
    return pairs.sortWithinPartitions("doc_id", "label", "words")


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", shard_rows: int = SHARD_ROWS) -> Network:
    """Train on all labelled documents; a fifth of them sets the limits instead."""
    documents = documents.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    marked = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        "doc_id is not null and label is not null")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    found = documents.select("doc_id").join(marked, "doc_id").groupBy(apart.alias("apart"), "label").count()
    counts = {(r["apart"], r["label"]): r["count"] for r in found.collect()}
    if len({y for _, y in counts}) < 2:
        return Network()
    split = len(counts) == 4
    if split:
        counts = {(a, y): n for (a, y), n in counts.items() if not a}
    toxic = sum(n for (_, y), n in counts.items() if y)
    rows = sum(counts.values())

    # Checkpointed, so that every round sees the same shards.
    examples = labelled_words(documents, marked, math.ceil(rows / shard_rows)).checkpoint(eager=True)
    training, judged = (examples.where(~apart), examples.where(apart)) if split else (examples, examples)
    found = training.select(F.explode(F.array_distinct("words")).alias("bucket")).groupBy("bucket").count()
    known = np.sort(found.where(F.col("count") >= LEAST_DOCUMENTS).select("bucket").toArrow().column(0).to_numpy())
    shards = training.select("label", "words")
    p, balance = _start(len(known)), math.sqrt(max(1.0, (rows - toxic) / toxic))
    for number in range(ROUNDS):
        p = _averaged_round(shards, known, p, balance, number)
    network = Network(
        {int(b): i + 1 for i, b in enumerate(known)}, p["e"], {w: p[f"f{w}"] for w in WIDTHS}, {w: p[f"b{w}"] for w in WIDTHS},
        p["v"], float(p["c"][0]),
    )
    _set_limits(network, judged, known)
    return network


def _set_limits(network: Network, judged: DataFrame, known: np.ndarray) -> None:
    """Shift the scores so that SCORE_LIMIT separates best, then find each language's own limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = _rows_of(known)
        for batch in batches:
            logits = np.array([_logit(network, row[w]) for w in _lists(batch.column("words"))])
            steps = pa.array(np.round(logits / STEP).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("label"), steps], ["lang", "label", "step"])

    steps = judged.mapInArrow(run, "lang string, label int, step bigint").groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "step").agg(
        F.sum(F.when(F.col("label") != 0, 1).otherwise(0)).alias("toxic"), F.count(F.lit(1)).alias("rows")
    ).toPandas()
    usual = math.log(SCORE_LIMIT / (1 - SCORE_LIMIT))
    shift = usual - _best_limit(steps)
    network.bias += shift
    for language, own in steps.groupby("lang"):
        if min(own["toxic"].sum(), (own["rows"] - own["toxic"]).sum()) >= 20:
            network.limits[language] = 1 / (1 + math.exp(-(_best_limit(own) + shift)))


def _best_limit(steps: pd.DataFrame) -> float:
    """The logit that separates with the highest F1; ``steps`` counts documents by logit."""
    ranked = steps.groupby("step")[["toxic", "rows"]].sum().sort_index(ascending=False)
    f1 = 2 * ranked["toxic"].cumsum() / (ranked["rows"].cumsum() + ranked["toxic"].sum())
    at, logits = int(f1.to_numpy().argmax()), ranked.index.to_numpy() * STEP
    return float((logits[at] + logits[at + 1]) / 2 if at + 1 < len(logits) else logits[at] - 1)


def _logit(network: Network, words: np.ndarray) -> float:
    ids = np.r_[0, 0, words, 0, 0]
    x, n = network.embeddings[ids], len(ids) - 2
    pooled = [sum(x[i : n + i] @ network.filters[w][i] for i in range(w)).max(0) + network.biases[w] for w in WIDTHS]
    return float(np.maximum(np.concatenate(pooled), 0) @ network.weights + network.bias)


def _scored(documents: DataFrame, network: Network, name: str) -> DataFrame:
    """All documents with their columns and their score in a new column ``name``."""
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logit = network.scorer()
        for batch in small_slices(batches):
            logits = np.array([logit(t) for t in batch.column("text").to_pylist()])
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -700, 700))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return documents.mapInArrow(run, f"{fields}, `{name}` double")


def _toxic(network: Network, score: str) -> Column:
    """Whether a score reaches its language's limit."""
    limit = F.lit(SCORE_LIMIT)
    for language, own in network.limits.items():
        limit = F.when(F.col("lang") == language, F.lit(own)).otherwise(limit)
    return F.col(score) >= limit


def score(documents: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score, toxic) of every document; score is from 0 to 1."""
    scored = _scored(documents.select("doc_id", "lang", "text"), network, "score")
    return scored.select("doc_id", "score", _toxic(network, "score").alias("toxic"))


def drop_toxic(documents: DataFrame, network: Network) -> DataFrame:
    """Documents under their language's limit, with all their columns."""
    name = unused(documents, "_score")
    return _scored(documents, network, name).where(~_toxic(network, name)).drop(name)
