"""Mixing sources to target weights by entropy balancing.

Every source has a target in words.  Among all document rates that meet the
targets, the wanted ones stay closest to taking each document once (least
relative entropy over the documents).  The dual of that problem is convex with
one multiplier for each source; its solution tilts the rate of a document to
exp(multiplier * size), up to the most copies allowed.  Newton steps find the
multipliers from sums over all documents.  Rates are then rounded into whole
copies so that each source's words come out near its target.  All work is
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.tables import row_key, stored

WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Newton steps end once every source is within this share of its target, or after so many.
CLOSE_ENOUGH, NEWTON_STEPS = 1e-6, 60
#: Groups of documents, by their turn in rounding up, whose sums are compared with what a source still lacks.
BINS = 4096
#: Documents of each source and size class (a factor of 2) from which the last ones are picked to close the gap to the target.
CLOSING_CHOICE = 8


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add `target` to a table of (source, source_size), one row per source.

    Sources in order take the weights in turn and share the total.  A target
    stops at `most` times its source's size, and the others share the excess by
    weight.  In order of that limit per unit of weight, a source is limited when
    the level that the rest would reach lies above its own limit.
    """
    turn = F.row_number().over(Window.orderBy("source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(Window.partitionBy())
    return (
        limited.withColumn("level", level).withColumn("open_level", open_level)
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def tilted_rate(most: int) -> Column:
    """Rate of a document of `size` words in a source with multiplier `tilt`; a source at its limit has none.  Without words it is 1."""
    return F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), float(most)).otherwise(F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size"))))


def source_tilts(rows: DataFrame, sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add `tilt` to the sources: the multiplier at which their documents' tilted rates meet the target.

    `rows` has `source` and `size` per document.  Documents of equal size share a
    rate, so each step sums over the sizes of a source and their counts.  The
    solution lies between 0 and the multiplier that brings the smallest document
    to the overall rate; a step that leaves what is still possible halves it
    instead.  Sums are whole numbers, so their order does not matter.
    """
    sizes = stored(rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    overall = F.log(F.col("target") / F.col("source_size"))
    smallest = sizes.groupBy("source").agg(F.min("size").alias("smallest"))
    at_limit = F.col("target") >= most * F.col("source_size") * (1 - CLOSE_ENOUGH)
    state = sources.where(~at_limit).join(smallest, "source").withColumn("bound", overall / F.col("smallest"))
    state = stored(state.select("source", "target", F.least(F.lit(0.0), "bound").alias("low"), F.greatest(F.lit(0.0), "bound").alias("high"), F.lit(0.0).alias("tilt")))
    words = F.col("n") * F.col("size") * tilted_rate(most)
    whole = lambda x: F.sum(F.round(x).cast("decimal(28,0)")).cast("double")
    for _ in range(NEWTON_STEPS):
        slope = F.when(F.col("tilt") * F.col("size") < math.log(most), words * F.col("size")).otherwise(0.0)
        sums = sizes.join(state, "source").groupBy("source").agg(whole(words * 1024).alias("reached"), whole(slope * 1024).alias("slope"))
        step = state.join(sums, "source").withColumn("gap", F.col("reached") / 1024 - F.col("target"))
        step = step.withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low"))).withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.when(F.col("slope") > 0, F.col("gap") * 1024 / F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        done = F.abs("gap") <= F.greatest(F.lit(0.5), CLOSE_ENOUGH * F.col("target"))
        tilt = F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(step.select("source", "target", "low", "high", tilt.alias("tilt"), done.alias("done")))
        if state.where("NOT done").isEmpty():
            break
        state = state.drop("done")
    return sources.join(state.select("source", "tilt"), "source", "left")


def _first_in_turn(rows: DataFrame, room: DataFrame) -> DataFrame:
    """`row` of the documents that fit into their source's `room` when they come in order of `bin`.

    Whole bins first, then part of the bin that holds the boundary, so that a
    source with many documents is spread and only those of one bin are sorted.
    """
    order = Window.partitionBy("source").orderBy("bin")
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("before", F.sum("bin_size").over(order) - F.col("bin_size")).join(room, "source").where("before <= room")
    bins = stored(bins.select("source", "bin", (F.col("room") - F.col("before")).alias("left"), (F.col("before") + F.col("bin_size") <= F.col("room")).alias("all")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("row_key", "row").rowsBetween(Window.unboundedPreceding, 0))
    split = rows.join(bins.where("NOT all"), ["source", "bin"]).withColumn("running", running).where("running <= left")
    return rows.join(bins.where("all"), ["source", "bin"]).select("row").unionByName(split.select("row"))


def _closing_picks(rows: DataFrame, room: DataFrame) -> DataFrame:
    """`row` of a few documents per source that fill `room`, the largest that fit first; the last may overshoot if that is nearer."""
    size_class = Window.partitionBy("source", F.floor(F.log2("size"))).orderBy("size", "row_key", "row")
    some = rows.withColumn("place", F.row_number().over(size_class)).where(F.col("place") <= CLOSING_CHOICE)
    choice = some.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("size", "row_key", "row")), asc=False).alias("choice")).join(room, "source")
    none = F.slice("choice", 1, 0)
    start = F.struct(F.col("room").alias("room"), none.alias("taken"), none.alias("rest"))

    def take(state: Column, doc: Column) -> Column:
        fits, one = doc["size"] <= state["room"], F.array(doc)
        return F.struct(
            F.when(fits, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.concat(state["taken"], one)).otherwise(state["taken"]).alias("taken"),
            F.when(fits, state["rest"]).otherwise(F.concat(state["rest"], one)).alias("rest"),
        )

    picks = choice.select(F.aggregate("choice", start, take).alias("picks")).select("picks.*")
    nearer = F.slice(F.array_sort(F.filter("rest", lambda doc: doc["size"] < 2 * F.col("room"))), 1, 1)
    return picks.select(F.explode(F.concat("taken", nearer)).alias("doc")).select("doc.row")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per row of `docs`: `doc_id`, `row_key`, `size` (words), `source_size`, `target`, `copies` and `taken`.

    A null text has no words, and a null source is a source of its own, the last.
    Documents get the whole copies that their rate holds; the rest of a source's
    target is met by one more copy of documents, those first whose rate's fraction
    most exceeds a number drawn from their hash, then of a few documents whose
    sizes fit what is still missing best.  Reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    source = F.struct(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"))
    rows = stored(docs.select("doc_id", row_key().alias("row_key"), source.alias("source"), size.alias("size")).withColumn("row", F.monotonically_increasing_id()))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    sources = stored(source_tilts(rows, stored(sources), most))
    rated = rows.join(sources.select("source", "tilt"), "source").withColumn("rate", tilted_rate(most)).withColumn("whole", F.floor(F.col("rate") + 1e-9))
    drawn = F.pmod(F.xxhash64("row_key"), F.lit(1 << 20)) / float(1 << 20)
    turn = (drawn - (F.col("rate") - F.col("whole")) + 1) / 2
    binned = stored(rated.select(*rows.columns, "whole", F.least(F.lit(BINS - 1), F.floor(turn * BINS)).alias("bin")))
    held = binned.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("held"))
    sources = stored(sources.drop("tilt").join(held, "source").withColumn("lacking", F.greatest(F.lit(0.0), F.col("target") - F.col("held"))).drop("held"))

    chosen = binned.withColumn("more", F.lit(0))
    for pick in (_first_in_turn, _first_in_turn, _closing_picks):
        got = chosen.groupBy("source").agg(F.sum(F.col("more") * F.col("size")).alias("got"))
        room = stored(sources.join(got, "source").select("source", (F.col("lacking") - F.col("got")).alias("room")).where("room > 0"))
        rest = chosen.where((F.col("whole") < most) & (F.col("more") == 0) & (F.col("size") > 0))
        if pick is _first_in_turn:  # a document that is too large would end the turn of all behind it
            rest = rest.join(room, "source").where("size <= room").drop("room")
        picked = pick(rest, room).withColumn("picked", F.lit(1))
        chosen = stored(chosen.join(picked, "row", "left").withColumn("more", F.col("more") + F.coalesce("picked", F.lit(0))).drop("picked"))
    copies = (F.col("whole") + F.col("more")).cast("long")
    return chosen.join(sources, "source").withColumn("copies", copies).select(
        "doc_id", "row_key", "size", F.col("source_size").cast("long"), "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
