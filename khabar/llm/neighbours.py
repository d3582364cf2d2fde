"""Approximate nearest neighbours through learned partitions.

On a sample of fixed size, the graph of nearest neighbours is cut again and
again into halves of equal size along its smoothest direction, which keeps
neighbours together.  A small softmax classifier then learns the part from
the vector.  It puts every row of the whole table into one part and sends a
query to its most probable parts, whose rows are compared exactly.  How many
parts that takes is measured on sampled vectors that nothing was learnt from:
few where vectors form groups, most of them where they are spread evenly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khabar.sinks.files import written

#: Vectors that partitions are learnt from, the most that the driver gets.
SAMPLE = 4_096

#: Vectors in a part, as long as the sample allows for enough parts, and sampled vectors in each at least.
PART_ROWS, PART_SAMPLE = 1_000, 64

#: Rows and queries of a part that are compared in one go.
ROWS_AT_ONCE, QUERIES_AT_ONCE = 20_000, 2_000


def neighbour_graph(vectors: np.ndarray, n: int) -> np.ndarray:
    """Indices of each vector's ``n`` nearest others by cosine; vectors have length 1."""
    near = []
    for at in range(0, len(vectors), 256):
        likeness = vectors[at:at + 256] @ vectors.T
        likeness[np.arange(len(likeness)), np.arange(at, at + len(likeness))] = -2
        near.append(np.argpartition(-likeness, n - 1, axis=1)[:, :n])
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, halvings: int, seed: int = 7) -> np.ndarray:
    """A part number for each vector: all parts have the same size, give or take one, and cut few edges."""
    parts, rng = np.zeros(len(vectors), np.int64), np.random.default_rng(seed)
    for _ in range(halvings):
        cut = parts * 2
        for part in range(parts.max() + 1):
            own = np.flatnonzero(parts == part)
            near = neighbour_graph(vectors[own], min(10, len(own) - 1))
            smooth = rng.standard_normal(len(own))
            for _ in range(60):  # averages over neighbours leave the direction along which the graph is loosest
                pulled = np.bincount(near.ravel(), np.repeat(smooth, near.shape[1]), len(own))
                smooth = smooth + smooth[near].mean(1) + pulled / np.maximum(1, np.bincount(near.ravel(), minlength=len(own)))
                smooth -= smooth.mean()
                smooth /= np.abs(smooth).max() or 1
            cut[own[np.argsort(smooth, kind="stable")[len(own) // 2:]]] += 1
        parts = cut
    return parts


def fit_router(vectors: np.ndarray, parts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Softmax weights, the constant last, that tell the part from the vector."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    target = np.eye(parts.max() + 1)[parts]
    weights, speed = np.zeros((x.shape[1], target.shape[1])), 0.0
    for _ in range(rounds):
        odds = np.exp((z := x @ weights) - z.max(1, keepdims=True))
        speed = 0.9 * speed + x.T @ (target - odds / odds.sum(1, keepdims=True)) / len(x)
        weights += 8.0 * speed
    return weights


def probes_needed(vectors: np.ndarray, weights: np.ndarray, asked: int, recall: float, k: int) -> int:
    """Parts to visit so that the last ``asked`` vectors find ``recall`` of their ``k`` nearest in the sample."""
    odds = vectors @ weights[:-1] + weights[-1]
    near = neighbour_graph(vectors, k)[-asked:]
    part = odds.argmax(1)[near]
    own = odds[-asked:]
    better = (own[:, None, :] > np.take_along_axis(own, part, 1)[:, :, None]).sum(2)
    return int(np.quantile(better, recall, method="higher")) + 1


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def nearest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and cosines of the ``k`` nearest rows of each query, ties to the smaller id."""
    rough = unit(queries) @ unit(rows).T
    lengths = np.sqrt((rows * rows).sum(1))
    for query, about in zip(queries, rough, strict=True):
        least = np.partition(about, -k)[-k] if len(about) > k else -2.0
        near = np.flatnonzero(about >= least - 1e-9)
        exact = (rows[near] * query).sum(1) / (lengths[near] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[near], -exact))[:k]
        yield ids[near][best], exact[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.96, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), ``key``, score.

    score is the cosine in double precision; ties go to the smaller key.  A
    query does not find its own key.  ``recall`` is the share of the true
    nearest to aim for.  Rows and queries whose vector is null,
    zero or has null or non-finite components take no part.  All other rows
    are indexed.  Equal vectors count as one row that keeps its k + 1 smallest
    keys, which is all that an answer can need.  Vectors have one length;
    other columns are ignored.  Empty tables give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return (df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
                .where(F.col("vector").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)))

    first = Window.partitionBy("vector").orderBy("id")
    distinct = written(usable(vectors).withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
                       .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")
    wanted = written(usable(queries), "queries")
    n = distinct.count()
    halvings = max(0, min(ceil(log2(max(1, n / PART_ROWS))), int(log2(max(1, min(n, SAMPLE) / PART_SAMPLE)))))
    sample = unit(as_matrix(distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).toPandas()["vector"])) if halvings else None
    router, probes = np.zeros((0, 1)), 1
    if halvings:
        asked = len(sample) // 8
        router = fit_router(sample[:-asked], balanced_parts(sample[:-asked], halvings))
        probes = probes_needed(sample, router, asked, recall, k)
    sent = vectors.sparkSession.sparkContext.broadcast(router)

    def routed(most: int):
        @F.pandas_udf("array<int>")
        def parts(own: pd.Series) -> pd.Series:
            if sent.value.shape[1] == 1:
                return pd.Series([[0]] * len(own))
            odds = unit(as_matrix(own)) @ sent.value[:-1] + sent.value[-1]
            return pd.Series(list(np.argsort(-odds, axis=1, kind="stable")[:, :most].astype(np.int32)))
        return parts

    rows = written(distinct.withColumn("part", F.explode(routed(1)("vector"))), "vector-index")
    looking = written(wanted.select("vector").distinct().withColumn("part", F.explode(routed(probes)("vector"))), "routes")
    blocks = (rows.groupBy("part").agg(F.ceil(F.count("*") / ROWS_AT_ONCE).alias("row_blocks"))
              .join(looking.groupBy("part").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).alias("query_blocks")), "part"))
    spread = lambda df, own, other: written(
        df.join(blocks, "part").withColumn(own, F.pmod(F.xxhash64("vector"), F.col(own + "s")))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1))), own)
    where = ["part", "row_block", "query_block"]

    def compare(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if own.empty or found.empty:
            return pd.DataFrame({"vector": [], "found": []})
        bounds = found["ids"].map(len).to_numpy()
        ids = np.concatenate(found["ids"].to_numpy())
        table = as_matrix(found["vector"]).repeat(bounds, axis=0)
        answers = nearest(as_matrix(own["vector"]), table, ids, k + 1)
        return pd.DataFrame({"vector": own["vector"], "found": [
            [{"less": -s, "id": i} for i, s in zip(a, b, strict=True)] for a, b in answers]})

    answers = (spread(looking, "query_block", "row_block").groupBy(*where)
               .cogroup(spread(rows, "row_block", "query_block").groupBy(*where))
               .applyInPandas(compare, "vector array<float>, found array<struct<less: double, id: bigint>>")
               .groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found")))
    own = F.filter("found", lambda x: x["id"] != F.col("id"))
    return (wanted.join(answers, "vector").select(F.col("id").alias("query_id"), F.posexplode(F.slice(own, 1, k)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), (-F.col("hit.less")).alias("score")))
