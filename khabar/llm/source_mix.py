"""A training mix in which each source has a stated share of all words.

Entropy balancing: of all mixes that meet the word targets, take the one
nearest to the corpus in relative entropy over its words.  Its document rates
are the overall rate tilted by exp(multiplier of the source), and Newton's
method finds the multipliers that solve the dual.  A word belongs to one
source only, so the Hessian is diagonal and every source iterates on its own
row.  Rates then become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khabar.sinks.files import written

#: Documents of one source and size that are ranked together.
RANKED_TOGETHER = 10_000


def word_count(text: str) -> Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], budget: float, most: float) -> DataFrame:
    """Per source: its words, its weight by rank of name, and its target.

    Targets share ``budget`` times all words by weight.  None is above
    ``most`` times its source; what a source can't take goes to the others by
    weight.  That is min(limit, level * weight) with one level for all, which
    is the highest that any set of the tightest sources at their limit gives.
    """
    by_name, tightest = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("tight", "number")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("tight", F.col("limit") / F.col("weight"))
            .withColumn("left", budget * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
            .withColumn("level", F.greatest(F.lit(0.0), F.max(F.col("left") / F.col("sharing")).over(everything))))
    return rows.select("source", "number", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def tilted_rate(target: Column, size: Column, budget: float, most: float) -> Column:
    """Copies per document that meet the target: budget * exp(multiplier), by Newton steps on the dual."""
    wanted = target / (budget * size)
    newton = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.lit(0.0),
                         lambda multiplier, _: multiplier - 1 + wanted * F.exp(-multiplier))
    return F.when((size > 0) & (target > 0), F.least(F.lit(float(most)), budget * F.exp(newton))).otherwise(0.0)


def extra_copies(groups: DataFrame) -> DataFrame:
    """How many documents of each source and size get one copy more than the whole part of their rate.

    Sizes are taken from the largest down, and each passes on the words that
    it took too few or too many, so a source ends within about half of its
    smallest document of its target.
    """
    kind = "struct<owed: double, taken: array<struct<size: bigint, n: bigint, extra: bigint>>>"

    def take(done: Column, x: Column) -> Column:
        owed = done["owed"] + F.col("part") * x["n"] * x["size"]
        extra = F.least(x["n"], F.greatest(F.lit(0), F.round(owed / F.greatest(x["size"], F.lit(1))))).cast("long")
        return F.struct((owed - extra * x["size"]).alias("owed"), F.concat(done["taken"], F.array(F.struct(
            x["size"].alias("size"), x["n"].alias("n"), extra.alias("extra")))).alias("taken")).cast(kind)

    start = F.struct(F.lit(0.0).alias("owed"), F.array().alias("taken")).cast(kind)
    return (groups.groupBy("number", "part")
            .agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
            .select("number", F.inline(F.aggregate("sizes", start, take)["taken"])))


def mix_sources(documents: DataFrame, weights: list[int], budget: float = 1.5, most: float = 2.0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Copies of each document in a mix of ``budget`` times all words.

    Sources in order of their names, null last, weigh ``weights``, repeating.
    Returns ``key``, size (words), source_size, target (of its source), copies
    and taken (words the mix takes).  ``most`` is a whole number, the copies a
    document has at most.  Null texts have no words and take none.  The
    choice depends on keys and sizes only, so reruns agree.  Other columns are
    ignored; an empty table gives an empty mix.
    """
    sizes = written(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")),
                    "document-sizes")
    targets = written(source_targets(sizes, weights, budget, most), "source-targets")
    rate = tilted_rate(F.col("target"), F.col("source_size"), budget, most)
    rated = (sizes.join(targets.withColumnRenamed("source", "of"), sizes.source.eqNullSafe(F.col("of")))
             .withColumn("rate", rate).withColumn("part", F.col("rate") - F.floor("rate"))
             .select("key", "size", "number", "source_size", "target", F.floor("rate").alias("whole"), "part"))
    groups = rated.groupBy("number", "part", "size").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / RANKED_TOGETHER)
    in_block = F.floor(F.col("extra") * (F.col("block") + 1) / blocks) - F.floor(F.col("extra") * F.col("block") / blocks)
    order = Window.partitionBy("number", "size", "block").orderBy(F.xxhash64("key", F.lit(1)), "key")
    copies = F.col("whole") + (F.row_number().over(order) <= in_block).cast("long")
    return (rated.join(extra_copies(groups), ["number", "size"])
            .withColumn("block", F.pmod(F.xxhash64("key"), blocks))
            .withColumn("copies", copies)
            .select(F.col("key").alias(key), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
