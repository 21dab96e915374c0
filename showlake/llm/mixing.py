"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of equal slots of a few thousand words. Slot ``i`` looks at the
fractional part of ``i`` times the golden ratio and falls to the source whose share of
[0, 1) holds that point, so any stretch of the schedule is close to the target weights.
The documents of each source lie end to end in shuffled order, are cut into blocks of the
same number of words, and the source's k-th slot takes its k-th block, starting over when
the source is used up. No source, and so no document, is taken more than three times.

A document's size is its number of words; null and empty texts have none and are never
taken. A null source is a source of its own, ordered last. Rows with the same doc_id are
separate documents. Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_REPEATS = 3
#: Words in a slot at most; a small corpus has shorter ones, so that it has enough of them.
SLOT_WORDS = 4096
LEAST_SLOTS = 50_000
#: Rows that one window sorts, about: longer orders are summed up from pieces of this length.
PIECE = 50_000
#: The golden ratio's fractional part as a 32-bit fraction.
GOLDEN, WHOLE = 2654435769, 1 << 32
BINS = 1024
BROADCAST_ROWS = 1_000_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """One row for each source: number, size, weight and target in words.

    Sources by code point weigh 1, 2, 3, 1, ... and share the size of all. A source gets
    at most ``repeats`` times its own size; the rest is shared again by weight. Ordered by
    size for its weight, the sources that are used up come first, so running sums give the
    share for each unit of weight that is left to the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = numbered.withColumn("weight", F.col("source_no") % 3 + 1).withColumn("most", repeats * F.col("source_size"))
    every = Window.partitionBy()
    ordered = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
    own = F.col("weight") * F.col("level") < F.col("most")
    share = levels.withColumn("level", F.max(F.when(own, F.col("level"))).over(every))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0)))
    return share.select("source", "source_no", "source_size", target.alias("target"))


def _running(df: DataFrame, group: str, piece: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the group, by ``piece`` and ``order``.

    Each piece is summed on its own and shifted by the sums of the pieces before it, so a
    group that holds most rows is still spread over many tasks.
    """
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    shifts = df.groupBy(group, piece).agg(F.sum(value).alias("_sum"))
    shifts = shifts.select(group, piece, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(shifts, [group, piece]).withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Every slot's source and block: (slot, source_no, block)."""
    spark = targets.sparkSession
    until = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select("source_no", ((until - F.col("target")) / total).alias("low"), (until / total).alias("high"))
    last = F.col("high") >= F.max("high").over(Window.partitionBy())
    shares = shares.withColumn("high", F.when(last, F.lit(2.0)).otherwise(F.col("high")))
    bins = F.sequence((F.col("low") * BINS).cast("int"), F.least((F.col("high") * BINS).cast("int"), F.lit(BINS - 1)))
    # At most one row for each bin and one more for each source.
    shares = shares.select("source_no", "low", "high", F.explode(bins).alias("bin"))
    point = (F.col("id") % (1 << 31) * F.lit(GOLDEN) % F.lit(WHOLE)) / F.lit(float(WHOLE))
    points = spark.range(slots).withColumn("point", point).withColumn("bin", (F.col("point") * BINS).cast("int"))
    taken = points.join(shares, "bin").where("low <= point and point < high")
    taken = taken.select(F.col("id").alias("slot"), "source_no", F.expr(f"id div {PIECE}").alias("piece"))
    return _running(taken, "source_no", "piece", [F.col("slot")], F.lit(1), "block").drop("piece")


def plan(documents: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken, first_slot, slots).

    ``slots`` has the slot where each use of the document begins, in order, and
    ``first_slot`` the first of them, which is null if the document is not taken.
    """
    # The texts are read once; what is kept of them is a few bytes for each document.
    # Rows can be alike in all of these, so each has a number of its own.
    row = F.monotonically_increasing_id().alias("row")
    sizes = documents.select(row, "doc_id", "source", word_count().alias("size")).checkpoint()
    targets = source_targets(sizes, repeats).checkpoint()
    words, sources, rows = (*targets.agg(F.sum("source_size"), F.count(F.lit(1))).first(), sizes.count())
    block = max(1, min(SLOT_WORDS, (words or 0) // LEAST_SLOTS))
    slots = schedule(targets, -(-(words or 0) // block))

    by_source = F.broadcast(targets) if sources <= BROADCAST_ROWS else targets
    known = sizes.join(by_source.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    shuffled = known.withColumn("_key", F.xxhash64("doc_id")).withColumn("_piece", F.pmod("_key", F.lit(rows // PIECE + 1)))
    laid = _running(shuffled, "source_no", "_piece", [F.col("_key"), F.col("doc_id"), F.col("size")], F.col("size"), "start").drop("_key", "_piece")

    # The document's words lie at start, start + source_size, ... of its source's endless row.
    passes = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: F.col("start") + i * F.col("source_size"))
    used = laid.select("*", F.explode_outer(F.when(F.col("size") > 0, passes)).alias("at"))
    blocks = F.sequence(F.expr(f"at div {block}"), F.expr(f"(at + size - 1) div {block}"))
    pieces = used.select("*", F.explode_outer(blocks).alias("block"))
    inside = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block) - F.greatest("at", F.col("block") * block)
    found = pieces.withColumn("inside", inside).join(slots, ["source_no", "block"], "left")
    # One for each pass over the source; a pass that begins later has no earlier slots.
    begins = [F.min(F.when(F.col("at") == F.col("start") + i * F.col("source_size"), F.col("slot"))) for i in range(repeats)]
    return found.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("inside"))), F.lit(0)).alias("taken"),
        F.min("slot").alias("first_slot"),
        F.array_compact(F.array(*begins)).alias("slots"),
    ).drop("row")


def mix(documents: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, rounded to whole ones.

    Rows come in the order of their slots, so any stretch is close to the target weights.
    """
    copies = plan(documents, repeats).select("doc_id", F.expr("cast(round(try_divide(taken, size)) as int)").alias("_copies"), "slots").where("_copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.struct("_copies", "slots")).alias("_most"))
    worded = documents.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))  # others may share an id with these
    # Documents travel as one column, so that none of theirs can clash with the new ones.
    packed = worded.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    repeated = packed.join(copies, F.col("document.doc_id").eqNullSafe(F.col("_id"))).select(
        "document", F.explode(F.slice("_most.slots", 1, F.col("_most._copies"))).alias("slot")
    )
    place = [F.col("slot"), F.col("document.doc_id")]
    return repeated.repartitionByRange(*place).sortWithinPartitions(*place).select("document.*")
