"""Near-duplicate documents: links by word shingles, found with a token-group matrix.

Two documents link when the Jaccard similarity of their sets of 5-word shingles is 0.75
or more. Checking documents against documents would be quadratic, so similar documents
are put into groups and a group is judged as a whole: the overlap of a document with the
union of a group's shingles bounds its overlap with every member. Only groups whose
bound reaches what a link needs are opened.

1. Documents with equal sets are one; only the first of them goes on.
2. A document whose few smallest shingle hashes hardly occur elsewhere has no partner and
   leaves (see ``SKETCH``). What remains is the part of the corpus with copies.
3. Of the others' shingles only those in two documents or more can match. If too few
   remain for a link, the document leaves.
4. Each document is compared with one leader, the document it shares most rare shingles
   with. Links to leaders form groups, whose members need no comparison among each other.
5. The matrix holds (shingle, size class, group). Documents look up their rarest shingles
   in it, which must include a common one if there is a link, and find groups of others.
6. Groups are bounded by their union of shingles and opened, members are compared exactly.

A text with fewer than five words has its whole sequence as its only shingle. Null texts
and texts without words have no shingles and no links. Shingles are compared as 64-bit
hashes. Rows that repeat a doc_id are one document if their texts are equal. Rows without
a doc_id are grouped with equal sets only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.llm.components import components
from showlake.llm.staging import spread_join, stored, with_ids
from showlake.llm.words import binaries, small_slices, text_bytes, window_hashes, word_hashes

SHINGLE = 5
#: Smallest hashes kept of each set, and how many of them must occur in another document.
#: Of two sets with similarity 0.75, each of the smallest 48 hashes of both together is in
#: both with probability 0.75; fewer than 12 of them are with a probability under 1e-12.
#: Sets of up to 48 shingles are held whole, and the test misses nothing.
SKETCH, LEAST_SHARED = 48, 12
#: Sizes within one class differ by less than 5 percent.
CLASS = 1.05


def shingles(text: str | None) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending."""
    hashes = word_hashes(text_bytes(text).lower().split())
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                binaries([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]),
                _lists([s[:SKETCH] for s in sets]),
            ],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets)], ["doc_id", "tokens"])


def needed(a: Column, b: Column) -> Column:
    """The smallest intersection of a link between sets of these sizes: 100 i >= 75 (a + b - i)."""
    return F.ceil(3 * (a + b) / 7)


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) / float(np.log(CLASS))).cast("int")


def _with_partners(sketches: DataFrame) -> DataFrame:
    """Step 2: doc_ids of sets that may have a partner.

    A shingle occurs once in a document's sketch, so even the most frequent one makes up
    a small part of the rows.
    """
    tokens = sketches.select("doc_id", F.size("sketch").alias("held"), F.explode("sketch").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("f")).where("f > 1").select("token")
    found = tokens.join(common, "token").groupBy("doc_id", "held").agg(F.count(F.lit(1)).alias("shared"))
    return found.where(F.col("shared") >= F.least(F.lit(LEAST_SHARED), F.ceil(0.75 * F.col("held")))).select("doc_id")


def _shared_sets(sets: DataFrame) -> DataFrame:
    """Step 3: (id, n, tokens), the tokens that others have too, rarest first; and ``most``,
    the largest partner that they suffice for."""
    tokens = sets.select(F.col("doc_id").alias("id"), F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    rare_first = F.transform(F.array_sort(F.collect_list(F.struct("f", "token"))), lambda t: t.token)
    shared = tokens.join(common, "token").groupBy("id", "n").agg(rare_first.alias("tokens"))
    return shared.withColumn("most", F.floor(7 * F.size("tokens") / 3) - F.col("n")).where("4 * size(tokens) >= 3 * n")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) that link, by their exact overlap."""
    one = lambda side: sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("tokens").alias(f"tokens_{side}"))
    both = pairs.join(one("a"), "a").join(one("b"), "b")
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(overlap >= needed(F.col("n_a"), F.col("n_b"))).select("a", "b")


def _rarest(sets: DataFrame, smallest_overlap: Column) -> DataFrame:
    """The rarest shared tokens that must include one of any overlap of that size."""
    count = F.size("tokens") - smallest_overlap + 1
    return sets.where(count > 0).select("id", "n", "most", F.explode(F.slice("tokens", F.lit(1), count)).alias("token"))


def links(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents with size and set, and links between the first documents of different sets.

    Links within a group are left out where a chain of others connects the two documents.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sizes = "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>"
    every = stored(texts.mapInArrow(_sketches, sizes), "sketches")
    firsts = every.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    ones = every.join(firsts, ["set_key", "doc_id"]).dropDuplicates(["doc_id"])
    candidates = stored(_with_partners(ones), "with-partners")
    # A repeated doc_id may bring several texts; one of them stands for the document.
    full = texts.join(candidates, "doc_id").mapInArrow(_sets, "doc_id bigint, tokens array<bigint>")
    sets = stored(_shared_sets(stored(full, "sets")), "shared-sets")

    # The larger of two sets looks for the smaller one. The smaller one must have 6/7 of its
    # tokens in common, so few of its rarest are enough to be found.
    index = _rarest(sets, F.ceil(6 * F.col("n") / 7)).select("id", "n", "most", "token")
    query = _rarest(sets, F.ceil(3 * F.col("n") / 4))

    leaders = index.groupBy("token").agg(F.min("id").alias("leader"))
    shared = query.join(leaders, "token").where("id != leader").groupBy("id", "leader").agg(F.count(F.lit(1)).alias("f"))
    chosen = shared.groupBy("id").agg(F.max(F.struct("f", F.bitwise_not("leader").alias("l"))).alias("best"))
    to_leaders = stored(_linked(chosen.select(F.col("id").alias("a"), F.bitwise_not("best.l").alias("b")), sets), "leader-links")

    grouped = components(to_leaders).withColumnRenamed("node", "id")
    members = stored(
        sets.select("id", "n", "most").join(grouped, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"),
        "members",
    )
    group_of = members.select("id", "group")
    matrix = index.join(group_of, "id").groupBy("token", _size_class(F.col("n")).alias("class"), F.col("group").alias("other")).agg(F.max("most").alias("reach"))
    classes = F.sequence(_size_class(F.ceil(3 * F.col("n") / 4)), _size_class(F.least("n", "most")))
    asked = query.where("4 * most >= 3 * n").join(group_of, "id").select("id", "n", "group", "token", F.explode(classes).alias("class"))
    met = asked.join(matrix, ["token", "class"]).where("group != other and reach >= n").select("id", "n", "other").distinct()
    opened = _opened(stored(met, "met-groups"), members, sets)
    return every.drop("sketch"), to_leaders.union(_linked(opened, sets))


def _opened(met: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Step 6: pairs of a document and the members of each group that its bound opens."""
    groups = members.groupBy(F.col("group").alias("other")).agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("size"))
    sized = met.join(groups, "other")
    # The union of a single document is the document: the comparison itself is the bound.
    alone = sized.where("size = 1").select("id", "n", "other", F.col("n").alias("overlap"))
    several = sized.where("size > 1")
    wanted = several.select("other").distinct()
    union = members.select("id", F.col("group").alias("other")).join(wanted, "other").join(sets.select("id", "tokens"), "id").select(
        "other", F.explode("tokens").alias("token")
    ).distinct()
    tokens = several.join(sets.select("id", "tokens"), "id").select("id", "n", "least", "other", F.explode("tokens").alias("token"))
    overlap = tokens.join(union, ["other", "token"]).groupBy("id", "n", "least", "other").agg(F.count(F.lit(1)).alias("overlap"))
    smallest = F.greatest("least", F.ceil(3 * F.col("n") / 4))
    qualifying = overlap.where(F.col("overlap") >= needed(F.col("n"), smallest)).select("id", "n", "other", "overlap")
    inside = members.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "most", F.col("group").alias("other"))
    # The bound also limits how large a linked member can be.
    pairs = alone.union(qualifying).join(inside, "other").where("n_b <= n and 4 * n_b >= 3 * n and most >= n and 3 * (n + n_b) <= 7 * overlap")
    return pairs.select(F.col("id").alias("a"), "b")


def similar_groups(documents: DataFrame) -> DataFrame:
    """For every document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    every, found = links(documents)
    joined = components(found)
    firsts = every.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    known = firsts.join(joined, F.col("first") == F.col("node"), "left").select("set_key", "copies", F.coalesce("component", "first").alias("component_id"))
    # One text may make up much of the corpus, so its copies go to several tasks.
    linked = spread_join(every.where("n_shingles > 0"), known, "set_key", "copies", "doc_id").select("doc_id", "n_shingles", "component_id")
    return linked.union(every.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    return with_ids(documents, similar_groups(documents).where("doc_id <=> component_id"))
