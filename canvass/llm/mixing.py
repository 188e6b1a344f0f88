"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over the run, given as straight lines between knots
``(progress, weight)``.  The integral of that schedule is the source's total weight and sets
its share of all words.  A document's place in the run follows from the words its source has
handed out before it: the schedule's integral is inverted at that share.  Sorting by these
positions gives a stream in which, at any moment, the sources mix by their weights then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, word_count
from canvass.llm.running import running_total
from canvass.plans.workspace import new_output_dir, written

#: No document is taken more often than this.
MAX_REPEATS = 3


def water_level(sources: DataFrame, total: Column, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (source_size, weight): its words in a mix of ``total`` words.

    Targets follow the weights, but none is above ``max_repeats`` times its source's size;
    what is over goes to the other sources by weight, until none is above.  All uncapped
    targets then are one common level times the weight.  With sources in order of cap over
    weight, that level is the largest of: (total - caps of the sources before) / weights of
    the rest.  A source without weight gets 0.  The window runs over one row per source.
    """
    cap = F.col("source_size") * max_repeats
    fullness = F.when(F.col("weight") > 0, cap / F.col("weight"))
    order = Window.orderBy(F.col("_full").asc_nulls_last(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    capped = sources.withColumns({"_full": fullness, "_cap": cap.cast("double")})
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = F.when(F.col("weight") > 0, left / F.sum("weight").over(rest))
    levels = capped.withColumn("_level", level)
    best = F.max("_level").over(Window.partitionBy())
    target = F.when(F.col("weight") > 0, F.least(F.col("_cap"), best * F.col("weight"))).otherwise(0.0)
    return levels.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("_full", "_cap", "_level")


def schedule_area(knots: Column) -> Column:
    """Integral of a schedule, an array of (progress, weight) knots joined by straight lines."""
    steps = F.zip_with(
        F.slice(knots, F.lit(1), F.size(knots) - 1),
        F.slice(knots, F.lit(2), F.size(knots) - 1),
        lambda a, b: (b["progress"] - a["progress"]) * (a["weight"] + b["weight"]) / 2,
    )
    return F.aggregate(steps, F.lit(0.0), lambda x, y: x + y)


def schedule_position(knots: Column, share: Column) -> Column:
    """The progress at which a schedule has handed out ``share`` (0 to 1) of its integral.

    On a line from weight a to b over a width h, the area up to x is a*x + (b-a)*x*x/(2h);
    solved for x in the form that stays exact when a equals b.
    """
    start = F.struct(
        (share * schedule_area(knots)).alias("left"),
        F.lit(None).cast("double").alias("at"),
        F.lit(None).cast("double").alias("p"),
        F.lit(None).cast("double").alias("w"),
    )

    def step(state: Column, knot: Column) -> Column:
        width = knot["progress"] - state["p"]
        area = F.coalesce(width * (state["w"] + knot["weight"]) / 2, F.lit(0.0))
        root = F.sqrt(F.greatest(state["w"] * state["w"] + 2 * state["left"] * F.try_divide(knot["weight"] - state["w"], width), F.lit(0.0)))
        inside = state["p"] + F.coalesce(F.try_divide(2 * state["left"], state["w"] + root), F.lit(0.0))
        found = F.when(state["at"].isNull() & state["p"].isNotNull() & (state["left"] <= area), F.least(inside, knot["progress"]))
        return F.struct(
            (state["left"] - area).alias("left"),
            F.coalesce(state["at"], found).alias("at"),
            knot["progress"].alias("p"),
            knot["weight"].alias("w"),
        )

    return F.aggregate(knots, start, step, lambda s: F.coalesce(s["at"], s["p"]))


def mix(docs: DataFrame, schedules: DataFrame, size: str = "size", key: str = "doc_id", share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how many words the mix takes of every document, and where in the run they stand.

    ``docs`` has ``source``, a row key and a size in words.  ``schedules`` has one row per
    source (null is a source) with ``knots``, an array of (progress, weight).  The mix holds
    ``share`` times all words.  Returns the columns of ``docs`` and

    * ``source_size`` and ``target``: the words of the source, and those the mix takes of it;
    * ``taken``: the words taken of this document, repeats counted.  A source is read in a
      fixed shuffled order, again from the start when it is through, up to its target; the last
      document is cut there.  None is taken more than ``max_repeats`` times;
    * ``positions``: the place in the run, 0 to 1, of each time the document is read.

    A source without a schedule, and a document without words, is not taken: 0 and no
    positions.  Reruns give the same rows.
    """
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    known = sizes.alias("s").join(schedules.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select("s.source", "source_size", "knots")
    weighted = known.withColumn("weight", F.coalesce(schedule_area(F.col("knots")), F.lit(0.0)))
    all_words = F.sum("source_size").over(Window.partitionBy()) * share
    targets = water_level(weighted.withColumn("_all", all_words), F.col("_all"), max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target", "knots"
    )
    placed = running_total(docs, ["source"], [key, size], size, "_start")
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    goal, whole = F.round("target").cast("bigint"), F.col("source_size")
    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    read = F.transform(passes, lambda p: F.struct((p * whole + F.col("_start")).alias("begin"), F.least(F.greatest(goal - p * whole - F.col("_start"), F.lit(0)), F.col(size)).alias("words")))
    rows = rows.withColumn("_read", F.filter(read, lambda r: r["words"] > 0))
    taken = F.aggregate("_read", F.lit(0).cast("bigint"), lambda x, r: x + r["words"])
    positions = F.transform("_read", lambda r: schedule_position(F.col("knots"), r["begin"] / F.col("target")))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], "source_size", "target", taken.alias("taken"), positions.alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The mix as a stream: one row per reading of a document, range-sorted by ``position``."""
    rest = [F.col(f"`{c}`") for c in mixed.columns if c != "positions"]
    return mixed.select(*rest, F.explode("positions").alias("position")).orderBy("position", "doc_id")


def cycling_schedules(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A schedule for every source: total weights repeat along the sources in code-point order, null last.

    The first weight's sources fade in over the run, from half their weight to one and a
    half times it; all others fade out.  The window runs over one row per source.
    """
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    kind = F.pmod(place, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (kind + 1).cast("int"))
    first = F.when(kind == 0, 0.5).otherwise(1.5)
    knots = [F.struct(F.lit(at).alias("progress"), (weight * factor).alias("weight")) for at, factor in ((0.0, first), (1.0, 2 - first))]
    return sources.select("source", F.array(*knots).alias("knots"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of every document when its source weighs 5, 2 or 1, in the order of training."""
    sizes = read_documents(spark, base_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = written(sizes, new_output_dir(spark, "source_mix"))
    mixed = mix(docs, cycling_schedules(docs))
    first = F.array_min("positions").alias("first_position")
    rows = mixed.select("doc_id", "source", "size", "source_size", "target", "taken", first)
    return rows.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
