"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words; documents are taken at rates that meet the
targets while staying as close as possible (in relative entropy of words) to the corpus.  The
rates are exponentials of dual variables, one for each source, found by Newton's method; the
dual separates by source, so all sources iterate in parallel.  Rates are rounded to whole
copies by size, the largest documents first: of each size class, documents in random order get one
more copy until its share of the target is reached as nearly as they allow, and the smaller
ones make up for what is left.  Then single documents are exchanged to come nearer still.

Rows are drawn by id, source and size.  Rows equal in all three, such as many without an id, are
numbered and drawn by their numbers, so the plan doesn't depend on how the table is partitioned.

All work is done by DataFrame functions.  Null texts have size 0; the null source is a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklab.llm.work import materialise
from clicklab.operators.joins import broadcast_if_small

_NEWTON_STEPS = 60
#: Parts of a size class that are added whole when rates are rounded.
_PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII blanks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(``source``, ``source_size``, ``target``) for rows of (``source``, ``size``).

    Sources in code point order, null last, take the weights in turn and share the total by
    them.  None gets more than ``most`` times its size; what is left goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Sources reach their limit in the order of limit / weight.  Up to the first that stays
    # below it, all are full; the rest share what remains by weight.
    limit = F.col("source_size") * float(most)
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(rest))
    open_level = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.max(open_level).over(everything)
    return sources.withColumn("_level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("_level") * F.col("weight"), limit)).alias("target")
    )


def balanced_rate(size: Column, target: Column) -> Column:
    """exp(x) at the minimum of size * exp(x) - target * x, by Newton steps from x = 0."""
    steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
    dual = F.aggregate(steps, F.lit(0.0), lambda x, _: x - 1 + target / (size * F.exp(x)))
    return F.when((size > 0) & (target > 0), F.round(F.exp(dual), 12)).otherwise(0.0)


def _alike() -> Column:
    return F.xxhash64("id", "source", "size")


def _with_draws(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with ``_row``, a hash of their own that is the same on every run; ``repeated``: ``_alike`` of equal rows."""
    rows = rows.withColumn("_alike", _alike())
    if repeated.isEmpty():
        return rows.withColumn("_row", F.xxhash64("_alike", F.lit(0).cast("long"))).drop("_alike")
    repeated, _ = broadcast_if_small(repeated)
    single = rows.join(repeated, "_alike", "left_anti").withColumn("_number", F.lit(0).cast("long"))
    # Equal rows are numbered from 0 slice by slice, so that many of them don't meet in one task.
    equal = rows.join(repeated, "_alike", "left_semi").withColumn("_at", F.monotonically_increasing_id())
    equal = materialise(equal.withColumn("_slice", F.shiftright("_at", 33)), "mix-equal-rows")
    before = Window.partitionBy("_alike").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = equal.groupBy("_alike", "_slice").agg(F.count("*").alias("_rows"))
    slices = slices.select("_alike", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_alike", "_slice").orderBy("_at")) - 1
    equal = equal.withColumn("_number", within).join(slices, ["_alike", "_slice"])
    equal = equal.withColumn("_number", F.col("_number") + F.col("_before")).select(*single.columns)
    return single.unionByName(equal).withColumn("_row", F.xxhash64("_alike", "_number")).drop("_alike", "_number")


def _draw() -> Column:
    """A random number from 0 to 1 for each row."""
    return F.pmod("_row", F.lit(1 << 30)) / float(1 << 30)


def _size_class() -> Column:
    """Binary digits of the size: sizes of one class differ by a factor below 2."""
    return F.length(F.bin("size"))


def _rounded_up(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """(``source``, ``extra``): documents drawn below ``extra`` of their size class get their rate rounded up."""
    parts = rows.groupBy("source", _size_class().alias("class"), F.floor(_draw() * _PARTS).alias("part")).agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source", "class").orderBy("part")  # of _PARTS rows at most
    stop = F.struct(F.sum("words").over(in_order).alias("words"), ((F.col("part") + 1) / _PARTS).alias("below"))
    stops = parts.select("source", "class", stop.alias("stop")).groupBy("source", "class")
    classes = stops.agg(F.max("stop.words").alias("words"), F.collect_list("stop").alias("stops"))
    none = F.array(F.struct(F.lit(0).cast("long").alias("words"), F.lit(0.0).alias("below")))
    by_size = F.struct("class", "words", F.concat(none, "stops").alias("stops"))
    classes = classes.groupBy("source").agg(F.sort_array(F.collect_list(by_size), asc=False).alias("classes"))
    shares = sources.select(F.col("source").alias("_source"), (F.col("rate") - F.floor("rate")).alias("share"))

    def fill(state: Column, sizes: Column) -> Column:
        wanted = state["left"] + F.col("share") * sizes["words"]
        nearest = F.array_min(
            F.transform(sizes["stops"], lambda s: F.struct(F.abs(s["words"] - wanted).alias("off"), s["below"].alias("below"), s["words"].alias("words")))
        )
        chosen = F.struct(sizes["class"].alias("class"), nearest["below"].alias("below"))
        return F.struct((wanted - nearest["words"]).alias("left"), F.concat(state["extra"], F.array(chosen)).alias("extra"))

    start = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<struct<class:int,below:double>>").alias("extra"))
    filled = classes.join(shares, F.col("source").eqNullSafe(F.col("_source")))
    return filled.select("source", F.map_from_entries(F.aggregate("classes", start, fill)["extra"]).alias("extra"))


def mix(
    rows: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, exchanges: int = 4
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan a mix of ``rows`` (``id``, ``source``, ``size``): its sources, the exchanged documents, and which rows are equal.

    ``with_copies`` applies the plan.  Each exchange picks, for every source, the one document whose
    copy more or less brings the source nearest to its target.
    """
    targets = source_targets(rows, weights, most)
    sources = materialise(targets.withColumn("rate", balanced_rate(F.col("source_size"), F.col("target"))), "mix-rates")
    repeated = materialise(rows.groupBy(_alike().alias("_alike")).count().filter("count > 1").select("_alike"), "mix-repeated")
    rows = materialise(_with_draws(rows, repeated), "mix-draws")
    extra = _rounded_up(rows, sources).withColumnRenamed("source", "_source")
    sources = sources.join(extra, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = materialise(sources, "mix-sources")
    exchanged = rows.select("_row", F.lit(0).alias("change")).limit(0)
    for _ in range(exchanges):
        planned = _planned(rows, sources, exchanged)
        missing = planned.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
        missing, _ = broadcast_if_small(materialise(missing.withColumnRenamed("source", "_source"), "mix-missing"))
        change = F.when(F.col("copies") > F.floor("rate"), -1).when(F.col("copies") < F.ceil("rate"), 1)
        after = F.abs(F.col("missing") - change * F.col("size"))
        best = (
            planned.join(missing, F.col("source").eqNullSafe(F.col("_source")))
            .filter(after < F.abs("missing"))
            .groupBy("source")
            .agg(F.min(F.struct(after.alias("after"), "_row", change.alias("change"))).alias("best"))
        )
        exchanged = exchanged.unionByName(best.select("best._row", "best.change")).groupBy("_row").agg(F.sum("change").alias("change"))
        exchanged = materialise(exchanged, "mix-exchanged")
    return sources, exchanged, repeated


def with_copies(rows: DataFrame, sources: DataFrame, exchanged: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with ``source_size``, ``target``, ``rate`` and ``copies``; copies are the rate rounded up or down.

    They are the rows of the plan, and may have more columns.
    """
    return _planned(_with_draws(rows, repeated), sources, exchanged).drop("_row")


def _planned(rows: DataFrame, sources: DataFrame, exchanged: DataFrame) -> DataFrame:
    sources, _ = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
    exchanged, _ = broadcast_if_small(exchanged.withColumnRenamed("_row", "_exchanged"))
    copies = F.floor("rate") + (_draw() < F.element_at("extra", _size_class())).cast("long")
    copies = F.greatest(F.floor("rate"), F.least(F.ceil("rate"), copies + F.coalesce("change", F.lit(0))))
    return (
        rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .join(exchanged, F.col("_row") == F.col("_exchanged"), "left")
        .withColumn("copies", copies)
        .drop("_source", "_exchanged", "change", "extra")
    )
