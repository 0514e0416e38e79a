"""Mixing sources to target sizes: each document gets a number of copies, so that its source reaches a target.

Entropy balancing: among all document rates that bring each source's words to
its target, take those nearest to 1 in relative entropy, counted half over
documents and half over words. The best rates are then exponentials,
``exp(tilt * size / (size + mean size))``, up to a limit. Newton steps find each source's
tilt; a step is one aggregation over the distinct sizes of each source, which
stand for its documents. The rates are rounded into whole copies so that the
errors cancel within each source.

Null and empty texts have size 0 and no copies. A null source is a source of
its own. Repeated rows are separate documents. An empty table gives an empty result.
Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.text import WORD, documents, free_name, stored

WEIGHTS = (5, 2, 1)  # given to the sources in turn, in code point order
LIMIT = 3  # most copies of a document, and most a source can grow
TOLERANCE = 1e-4  # of a source's target, for its rates
PORTION = 65_536  # documents of one source and size that one task ranks
LARGE = 1_000  # a document is large if it holds more than this part of its source


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """``sources`` (key, total) with ``target``, its weighted share of all words up to ``limit * total``, and its ``slack``.

    What a limit takes from one source is shared by the others, by weight. The
    windows see one small row per source. With the first k sources at their
    limits, the rest share what is left at some level a weight; the true level
    is the highest of these.
    """
    in_order = Window.orderBy(F.col("key") == "", "key")
    by_reach = Window.orderBy(F.col("total") / F.col("weight"), "key")
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_reach.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("total").over(everything) - limit * F.coalesce(F.sum("total").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("total") * float(limit), F.col("level") * F.col("weight")))
            .withColumn("slack", F.col("target") * TOLERANCE).drop("weight", "level"))


def _rate(limit: int) -> Column:
    return (F.when(F.col("target") <= 0, 0.0).when(F.col("target") >= limit * F.col("total"), float(limit))
            .otherwise(F.least(F.lit(float(limit)), F.exp(F.col("tilt") * F.col("lean")))))


def balanced(groups: DataFrame, sources: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``groups`` (key, size, portion, n) with the ``rate`` that brings each source to its ``target``.

    ``sources`` has key, target and slack, the error in words that may stay.
    Newton steps on the logarithm of each source's words, kept inside a
    bracket that every step narrows.
    """
    totals = groups.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("total"), F.sum("n").alias("docs"))
    change = F.log(F.col("target") / F.col("total"))
    widest = F.col("total") / F.col("docs") + 1  # at this many times ``change``, even a text of one word changes enough
    state = stored(totals.join(sources.select("key", "target", "slack"), "key").select(
        "key", "target", "slack", "total", (F.col("total") / F.col("docs")).alias("mean"), (2 * change).alias("tilt"),
        F.least(widest * change, F.lit(0.0)).alias("low"),
        F.greatest(widest * F.log(F.lit(float(limit))), F.lit(0.0)).alias("high"), F.lit(False).alias("done")), "mix-tilts")

    def leaning(state: DataFrame) -> DataFrame:
        return groups.join(state, "key").withColumn("lean", F.col("size") / (F.col("size") + F.col("mean")))

    while not state.where("not done").isEmpty():
        words = F.col("n") * F.col("size") * F.col("rate")
        reached = (leaning(state.where("not done")).withColumn("rate", _rate(limit)).groupBy("key")
                   .agg(F.sum(words).alias("words"),
                        F.sum(F.when(F.col("rate") < limit, words * F.col("lean")).otherwise(0.0)).alias("slope")))
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.try_divide("words", "slope")
        close = ((F.abs(F.col("words") - F.col("target")) <= F.col("slack")) | (F.col("target") <= 0)
                 | (F.col("target") >= limit * F.col("total")))
        moved = state.join(reached, "key", "left").select(
            "key", "target", "slack", "total", "mean",
            F.when(F.col("done") | close, F.col("tilt")).when((newton > low) & (newton < high), newton)
            .otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), (F.col("done") | close).alias("done"))
        state = stored(moved, "mix-tilts")
    return leaning(state).select(*groups.columns, _rate(limit).alias("rate"))


def _large_copies(groups: DataFrame, limit: int) -> DataFrame:
    """Copies of large documents: from the largest on, each size takes what brings the sum nearest to its due.

    A source has fewer than ``LARGE`` large documents, so its array is short.
    """
    each = F.struct("size", "portion", "n", "rate")
    start = F.struct(F.lit(0.0).alias("due"), F.lit(0.0).alias("taken"),
                     F.array().cast("array<struct<size:bigint,portion:int,copies:bigint>>").alias("found"))

    def step(state: Column, group: Column) -> Column:
        due = state["due"] + group["n"] * group["size"] * group["rate"]
        copies = F.least(F.greatest(F.round((due - state["taken"]) / group["size"]), F.lit(0.0)),
                         (limit * group["n"]).cast("double"))
        return F.struct(due.alias("due"), (state["taken"] + copies * group["size"]).alias("taken"), F.concat(
            state["found"], F.array(F.struct(group["size"].alias("size"), group["portion"].alias("portion"),
                                             copies.cast("bigint").alias("copies")))).alias("found"))

    return (groups.groupBy("key").agg(F.sort_array(F.collect_list(each), asc=False).alias("sizes"))
            .select("key", F.explode(F.aggregate("sizes", start, step, lambda s: s["found"])).alias("g"))
            .select("key", "g.*"))


def group_copies(groups: DataFrame, sources: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``copies`` for each of the ``groups`` (key, size, portion, n), together near each source's target.

    Large documents are rounded first; the others are then balanced anew to
    what is left, and rounded along their running sum from the largest size
    down, which leaves an error below one of their documents.
    """
    is_large = F.col("size") * LARGE > F.col("total")
    sized = groups.join(sources.select("key", "total"), "key")
    large_ones = sized.where(is_large).select("key", "size", "portion")
    rated = stored(balanced(groups, sources, limit), "mix-rates")
    large = stored(_large_copies(rated.join(large_ones, ["key", "size", "portion"]), limit), "mix-large")
    taken = large.groupBy("key").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    left = sources.join(taken, "key", "left").select(
        "key", F.greatest(F.col("target") - F.coalesce("taken", F.lit(0)), F.lit(0.0)).alias("target"), "slack")
    others = balanced(stored(sized.where(~is_large).drop("total"), "mix-others"), left, limit)
    running = F.sum(F.col("n") * F.col("rate")).over(
        Window.partitionBy("key").orderBy(F.desc("size"), "portion").rowsBetween(Window.unboundedPreceding, 0))
    upto = others.withColumn("upto", F.floor(running + 0.5))
    before = F.lag("upto", 1, 0).over(Window.partitionBy("key").orderBy(F.desc("size"), "portion"))
    rounded = upto.select("key", "size", "portion", F.least(F.col("upto") - before, limit * F.col("n")).alias("copies"))
    return large.unionByName(rounded)


def add_copies(docs: DataFrame, keep: Sequence[str] = ("doc_id",), source: str = "source", text: str = "text",
               id_column: str = "doc_id", weights: Sequence[int] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a struct ``mix``: size, source_size, target and copies.

    ``copies`` is how often the mix takes the document, ``limit`` times at
    most. Equal sizes of one source share their copies evenly, in order of a
    hash of their ids, so a second run gives the same mix.
    """
    mix = free_name(docs.select(*(f"`{c}`" for c in keep)), "mix")
    own = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("own")
    sized = stored(docs.select(
        own, F.coalesce(F.concat(F.lit("="), f"`{source}`"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(f"`{id_column}`").alias("draw")), "mix-sizes")
    sizes = stored(sized.groupBy("key", "size").agg(F.count("*").alias("n")), "mix-groups")
    sources = stored(source_targets(sizes.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("total")),
                                    weights, limit), "mix-targets")
    portions = sizes.select("key", "size", F.ceil(F.col("n") / PORTION).alias("portions"))
    placed = sized.join(portions, ["key", "size"]).withColumn("portion", F.pmod("draw", "portions").cast("int"))
    groups = stored(placed.where("size > 0").groupBy("key", "size", "portion").agg(F.count("*").alias("n")), "mix-portions")
    copies = groups.join(group_copies(groups, sources, limit), ["key", "size", "portion"])
    place = F.row_number().over(Window.partitionBy("key", "size", "portion").orderBy("draw"))
    share = F.expr("copies * place div n - copies * (place - 1) div n")
    found = (placed.join(copies, ["key", "size", "portion"], "left").withColumn("place", place)
             .join(sources.withColumnRenamed("total", "source_size"), "key"))
    return found.select("own.*", F.struct("size", "source_size", "target", F.coalesce(share, F.lit(0)).alias("copies")).alias(mix))


def repeated(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """The mixed corpus itself: each row of :func:`add_copies` as often as it has copies."""
    return mixed.withColumn(mix, F.explode(F.array_repeat(f"`{mix}`", F.col(f"`{mix}`.copies").cast("int"))))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and how many words the mix takes from it."""
    mixed = add_copies(documents(spark, root))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
