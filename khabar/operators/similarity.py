"""Near-duplicate titles: all pairs with word-set Jaccard similarity >= a threshold.

Exact set-similarity join by prefix filtering (Chaudhuri, Ganti and Kaushik,
ICDE 2006; Xiao et al., WWW 2008).  Words are ordered globally from rarest
to most common; two sets with Jaccard >= t that have two words or more in
common share two among the first ``n - ceil(t * n) + 2`` words of each.  So
only titles sharing a *pair* of prefix words become candidates, a length
filter prunes them further, and every candidate is verified exactly.  There
are far more word pairs than words, so the groups of titles sharing one stay
small while the vocabulary stops growing.  Sets so small that one common word
may be enough are looked up by single words as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.functions.text import NON_WHITESPACE_CLASS


def word_sets(titles: DataFrame, text: str = "norm_title", *more: str) -> DataFrame:
    """``(text, *more, words, n)``: the distinct words of each distinct text (empty sets dropped)."""
    sets = (titles.select(text, *more).distinct()
            .withColumn("words", F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(NON_WHITESPACE_CLASS + "+"), 0)))
            .withColumn("n", F.size("words")))
    return sets.where(F.col("n") > 0)


def similar_pairs(titles: DataFrame, threshold_num: int = 4, threshold_den: int = 5,
                  text: str = "norm_title", known: str | None = None) -> DataFrame:
    """Pairs ``(title_a < title_b, jaccard)`` with Jaccard >= num/den, exactly.

    Thresholds are rational so the test is exact integer arithmetic.  Titles
    with the same value in the column ``known`` are not paired.
    """
    sets = word_sets(titles, text, *([known] if known else [])).withColumnRenamed(text, "t")
    sets = sets.withColumn("g", F.col(known) if known else F.col("t"))
    exploded = sets.select("t", "g", "n", F.explode("words").alias("w"))
    freq = exploded.groupBy("w").agg(F.count(F.lit(1)).alias("df"))
    # Position of each word in the title's rarest-first order.
    ordered = (exploded.join(freq, "w")
               .groupBy("t", "g", "n").agg(F.array_sort(F.collect_list(F.struct("df", "w"))).alias("ranked")))
    min_overlap = F.expr(f"CAST(ceil(n * {threshold_num} / {threshold_den}) AS INT)")
    words = ordered.select("t", "g", "n", F.transform("ranked", lambda x: x.getField("w")).alias("words"), min_overlap.alias("least"))
    prefix = F.slice("words", 1, F.col("n") - F.col("least") + 2)
    word_pairs = F.flatten(F.transform(prefix, lambda x, i: F.transform(
        F.slice(prefix, i + 2, F.size(prefix)), lambda y: F.concat_ws(" ", x, y))))
    alone = F.when(F.col("least") < 2, F.slice("words", 1, F.col("n") - F.col("least") + 1)).otherwise(F.array().cast("array<string>"))
    keys = words.select("t", "g", "n", "words", F.explode(F.concat(word_pairs, alone)).alias("w"))
    a, b = keys.alias("a"), keys.alias("b")
    length_ok = ((F.col("b.n") * threshold_den >= F.col("a.n") * threshold_num) &
                 (F.col("a.n") * threshold_den >= F.col("b.n") * threshold_num))
    candidates = a.join(b, (F.col("a.w") == F.col("b.w")) & (F.col("a.t") < F.col("b.t")) & (F.col("a.g") != F.col("b.g")) & length_ok)
    inter = F.size(F.array_intersect("a.words", "b.words"))
    union = F.col("a.n") + F.col("b.n") - inter
    verified = (candidates.select(F.col("a.t").alias("title_a"), F.col("b.t").alias("title_b"),
                                  inter.alias("inter"), union.alias("union"))
                .where(F.col("inter") * threshold_den >= F.col("union") * threshold_num))
    # A pair of titles is found once for each look-up they share.
    return verified.select("title_a", "title_b", (F.col("inter") / F.col("union")).alias("jaccard")).distinct()
