"""Mix the documents of several sources to target weights, by Pareto order sampling.

A source whose target is r times its size gives floor(r) whole copies of every
document. For the rest, each document draws random odds and is ranked by these
divided by its inclusion odds. Those are the odds of the fraction that its source
has left, raised for documents longer than the source's mean and lowered for shorter
ones. The lowest ranks are taken until their words fill what the target leaves open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import reliable_checkpoint

#: Ranks are counted in so many bins per source; only the bin at the cut is sorted.
BINS = 1 << 14
#: Up to so many sources, their targets are sent to every task.
BROADCAST_SOURCES = 100_000


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 7, length_power: float = 0.5,
                text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Add to each document how often a mix of the corpus's own size takes it.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the
    words of all documents. No target exceeds ``most`` times its source's size; what
    that leaves over is shared again by weight. Words are runs of anything but ASCII
    white space; a null text has none.

    Inclusion odds grow with a document's words to the power ``length_power``: long
    documents, which are rare and teach long contexts, are taken once more sooner than
    short ones. With 0 all documents of a source have the same odds.

    Adds ``size``, ``source_size``, ``target`` (of the source), ``copies`` and
    ``taken`` (``copies * size``), replacing columns of these names. All rows stay.
    Draws depend on seed, id and text alone: runs agree, and repeated rows are taken
    together. A source without words has a target of 0.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    size = F.coalesce(F.regexp_count(F.col(text), F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11)
    narrow = reliable_checkpoint(docs.select(F.col(source).alias("of"), size.alias("size"), draw.alias("draw")))
    sources = narrow.groupBy("of").agg(F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean_size"))
    cuts = reliable_checkpoint(_cuts(narrow, reliable_checkpoint(_targets(sources, weights, most)), length_power))
    few = cuts.count() <= BROADCAST_SOURCES
    cuts = cuts.withColumnsRenamed({"of": "_of", "whole": "_whole", "odds": "_odds", "cut": "_cut"})
    cuts = F.broadcast(cuts) if few else cuts
    joined = docs.withColumns({"size": size, "_draw": draw}).join(cuts, F.col(source).eqNullSafe(F.col("_of")), "left")
    place = F.struct(_rank(F.col("_draw"), F.col("size"), F.col("_odds"), length_power).alias("rank"), F.col("_draw").alias("draw"))
    copies = F.col("_whole") + F.when((F.col("size") > 0) & (place <= F.col("_cut")), 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).select(
        *docs.columns, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Each source's share of all words, by weight, with no share above ``most`` times its size.

    With sources in order of the level at which they fill up, the first that does
    not fill at the level left by those before it tells the common level. The
    windows run over one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("of").isNull(), "of")) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    by_level = Window.orderBy("full_at", F.col("of").isNull(), "of")
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (weighed.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("common", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"])
            .select("of", "source_size", "mean_size", F.coalesce(F.least("full_at", "common"), F.col("full_at")).alias("level"), "weight")
            .select("of", "source_size", "mean_size", (F.col("level") * F.col("weight")).alias("target")))


def _rank(draw: Column, size: Column, odds: Column, length_power: float) -> Column:
    """Random odds over a document's inclusion odds, brought to the range from 0 to 1.

    ``odds`` are those of a document of one word in its source.
    """
    u = (draw + 0.5) / float(1 << 53)
    ratio = (u / (1 - u)) / (odds * F.pow(F.greatest(size, F.lit(1)).cast("double"), F.lit(length_power)))
    return ratio / (1 + ratio)


def _cuts(narrow: DataFrame, totals: DataFrame, length_power: float) -> DataFrame:
    """Per source its whole copies, the odds of one word, and the last place in rank order that is taken once more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    totals = totals.withColumn("whole", F.floor(ratio + 1e-12)).withColumn("open", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    share = F.col("open") / F.col("source_size")
    totals = totals.withColumn("odds", F.when(F.col("open") >= 0.5, share / (1 - share) / F.pow("mean_size", F.lit(length_power))))
    partial = totals.where("odds is not null").select("of", "open", "odds")
    ranked = (narrow.where("size > 0").join(partial, narrow["of"].eqNullSafe(partial["of"])).drop(partial["of"])
              .withColumn("rank", _rank(F.col("draw"), F.col("size"), F.col("odds"), length_power))
              .withColumns({"bin": F.floor(F.col("rank") * BINS), "place": F.struct("rank", "draw")}))
    earlier = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = (ranked.groupBy("of", "open", "bin").agg(F.sum("size").alias("size"), F.max("place").alias("top"))
              .withColumns({"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "below": F.max("top").over(earlier)})
              .where(F.col("before") <= F.col("open")).groupBy(F.col("of").alias("cut_of"))
              .agg(F.max(F.struct("bin", "before", "below")).alias("at")).select("cut_of", "at.before", "at.below", F.col("at.bin").alias("cut_bin")))
    near = (ranked.join(at_cut, ranked["of"].eqNullSafe(at_cut.cut_of) & (F.col("bin") == F.col("cut_bin")))
            .groupBy("of", "open", "before", "place").agg(F.sum("size").alias("size")))
    filled = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place"))
    # The document across the cut is taken if that comes nearer to the target.
    last = (near.withColumn("filled", filled).where(2 * (F.col("filled") - F.col("open")) <= F.col("size"))
            .groupBy(F.col("of").alias("last_of")).agg(F.max("place").alias("last")))
    cut = at_cut.join(last, at_cut.cut_of.eqNullSafe(last.last_of), "left").select("cut_of", F.coalesce("last", "below").alias("cut"))
    return totals.join(cut, totals["of"].eqNullSafe(cut.cut_of), "left").select("of", "source_size", "target", "whole", "odds", "cut")
