"""Mixing of sources to target weights, with weights that change during training.

Each source gets a share of the words to train on, and a schedule that says how its
weight moves between the start and the end of training.  Integrating the schedule
gives the words that a source owes up to any moment; inverting that gives the moment
at which each of its documents is due.  Sorting by that position yields the order
of training, in which every source keeps to its schedule.

Running totals over a source are taken in two steps, over hash buckets and then
within a bucket, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graph import written

#: Weights of the sources in code-point order, repeating, and their trends: the
#: weight's factor at the start and at the end of training.
WEIGHTS = (5.0, 2.0, 1.0)
TRENDS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: Hash buckets per source for running totals.
BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def _in_turn(values: tuple, rank: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float, weights: tuple, max_repeats: int) -> DataFrame:
    """Add ``rank`` and ``target`` to one row per source (``source``, ``source_size``).

    The targets sum to ``share`` of all words and are in proportion to the weights,
    but for sources that reach ``max_repeats`` times their size: what these can't
    give goes to the others, again by weight.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumns({"weight": _in_turn(weights, F.col("rank")), "cap": F.col("source_size") * float(max_repeats)})
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(rest))
    # the sources that fill up come first; the first one that doesn't sets the level for it and all after it
    fits = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "rank", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select("source", "source_size", "rank", "target")


def _due(part: Column, start: Column, end: Column) -> Column:
    """Moment in 0..1 at which a source has given ``part`` of its words, its weight going from ``start`` to ``end``."""
    return (start + end) * part / (start + F.sqrt(start * start + (end * end - start * start) * part))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple = WEIGHTS, trends: tuple = TRENDS, max_repeats: int = 2) -> DataFrame:
    """Decide how often and when each document is trained on.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of its source),
    ``taken`` (words taken of it, repeats counted) and ``positions``, one moment
    between 0 and 1 for each time it is used.  A source's documents are used in an
    order drawn from a hash of id and text, from the start again once all are
    through, until the target is met to within half a document.

    Null and empty texts have no words and take none, though they keep their
    positions.  A null source is a source of its own, last in order.  Rows
    repeated exactly may swap results.  Columns of ``docs`` with one of the added
    names are replaced; all others stay.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    docs = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    docs = docs.withColumn("_order", F.xxhash64(F.col("doc_id"), F.col("text"))).withColumn("_bucket", F.shiftright("_order", 64 - BUCKET_BITS))

    buckets = docs.groupBy("source", "_bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), share, weights, max_repeats)
    running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(running), F.lit(0)))
    plan = buckets.alias("b").join(sources.alias("s"), F.expr("b.source <=> s.source")).select(
        F.col("b.source").alias("_source"), F.col("_bucket").alias("_its"), "before", "source_size", "rank", "target")

    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = docs.join(plan, F.expr("source <=> _source and _bucket = _its"))
    middle = F.col("before") + F.col("_within") + F.col("size") / 2
    times = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")))).otherwise(0).cast("int")
    start, end = (_in_turn(tuple(t[i] for t in trends), F.col("rank")) for i in (0, 1))
    rows = rows.withColumn("_times", F.least(times, F.lit(max_repeats)))
    passes = F.when(F.col("_times") > 0, F.sequence(F.lit(0), F.col("_times") - 1)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumns({
        "taken": F.col("size") * F.col("_times"),
        "positions": F.transform(passes, lambda p: _due(F.least((middle + p * F.col("source_size")) / F.col("target"), F.lit(1.0)), start, end)),
    })
    return rows.drop("_order", "_bucket", "_within", "_source", "_its", "before", "rank", "_times")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document, range-sorted by ``position``."""
    rows = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return rows.orderBy("position", "doc_id")


def with_places(mixed: DataFrame) -> DataFrame:
    """Add ``places``: where each use of a document comes in the order of training, counted from 0 over all uses.

    The uses are range-sorted; each sorted part numbers its own from where the parts
    before it end.  All columns are written once on the way, so leave out the texts.
    """
    rows = written(mixed.drop("places").withColumn("_row", F.monotonically_increasing_id()))
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    uses = written(in_training_order(rows.select("_row", "doc_id", "positions")).select("_row", F.spark_partition_id().alias("_part"), within.alias("_at")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = uses.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    places = uses.join(F.broadcast(parts), "_part").groupBy("_row").agg(F.array_sort(F.collect_list(F.col("_before") + F.col("_at"))).alias("places"))
    return rows.join(places, "_row", "left").withColumn("places", F.coalesce("places", F.array().cast("array<long>"))).drop("_row")
