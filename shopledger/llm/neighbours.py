"""Approximate nearest neighbours by learned partitions.

1. A bounded sample of vectors is linked into a nearest-neighbour graph, and
   the graph is cut into parts of equal size with few links between them.
2. A small classifier learns from the sample in which parts a vector's
   neighbours lie.  It files every vector under its most probable part.
3. A query is compared with all vectors of its most probable parts, by cosine
   in double precision.  How many parts that takes is read off the sample.

The sample shapes the parts only; every vector is filed and can be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import checkpoint_dir

SAMPLE_ROWS = 8192
PART_SAMPLE = 256
GRAPH_DEGREE = 10
# Rows of the sample compared with all of it at a time.
GRAPH_ROWS = 128
REFINE_ROUNDS = 12
STEPS = 300
# Part of the neighbours in the sample's graph that the number of parts to look into must reach.
AIMED_RECALL = 0.95
# Vectors a query looks at unless there are fewer.
MIN_CANDIDATES = 1000
# Vectors and queries that meet in one task.
BLOCK_ROWS = 16_384


class Router(NamedTuple):
    """A softmax classifier over parts."""

    weights: np.ndarray
    bias: np.ndarray

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of every vector, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights + self.bias), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def neighbour_graph(unit: np.ndarray, degree: int) -> np.ndarray:
    """Indexes of the nearest other points of every point."""
    found = []
    unit = unit.astype(np.float32)
    for at in range(0, len(unit), GRAPH_ROWS):
        near = unit[at:at + GRAPH_ROWS] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, degree - 1, axis=1)[:, :degree].astype(np.int32))
    return np.concatenate(found)


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for every point: equal sizes (up to 10 %), few graph links between parts.

    Points start in equal slices along their main directions and then move to
    where most of their neighbours are, those with most to gain first, as far
    as there is room.
    """
    part, groups = np.zeros(len(unit), np.int64), [(np.arange(len(unit)), parts)]
    number = 0
    while groups:
        rows, count = groups.pop()
        if count == 1:
            part[rows] = number
            number += 1
            continue
        centred = unit[rows] - unit[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ axis, kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        groups += [(order[:cut], left), (order[cut:], count - left)]
    room = int(np.ceil(1.1 * len(unit) / parts))
    everyone = np.arange(len(unit))
    for _ in range(REFINE_ROUNDS):
        votes = np.zeros((len(unit), parts), np.int32)
        np.add.at(votes, (np.repeat(everyone, graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[everyone, best] - votes[everyone, part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for k in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[k]] < room:
                sizes[part[k]] -= 1
                sizes[best[k]] += 1
                part[k] = best[k]
                moved += 1
        if not moved:
            break
    return part


def learn(sample: np.ndarray) -> Router:
    """Cut the sample's neighbour graph into parts and learn to predict them."""
    unit = _unit(sample)
    parts = max(1, len(unit) // PART_SAMPLE)
    if parts == 1:
        return Router(np.zeros((unit.shape[1], 1)), np.zeros(1))
    graph = neighbour_graph(unit, GRAPH_DEGREE)
    part = balanced_parts(unit, graph, parts)
    wanted = np.zeros((len(unit), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(unit)), GRAPH_DEGREE), part[graph].ravel()), 0.5 / GRAPH_DEGREE)
    wanted[np.arange(len(unit)), part] += 0.5
    weights, bias = np.zeros((unit.shape[1], parts)), np.zeros(parts)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(STEPS):
        scores = unit @ weights + bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (wanted - chance / chance.sum(axis=1, keepdims=True)) / len(unit)
        speed, bias_speed = 0.9 * speed + unit.T @ error, 0.9 * bias_speed + error.sum(axis=0)
        weights, bias = weights + 20 * speed, bias + bias_speed
    return Router(weights, bias)


def probes_needed(router: Router, sample: np.ndarray, aimed: float = AIMED_RECALL) -> int:
    """The number of most probable parts that hold ``aimed`` of the sample's nearest neighbours."""
    ranked = router.rank(sample)
    if ranked.shape[1] == 1:
        return 1
    graph = neighbour_graph(_unit(sample), GRAPH_DEGREE)
    place = np.argsort(ranked, axis=1)[np.arange(len(sample))[:, None], ranked[graph, 0]]
    return int(np.quantile(place, aimed)) + 1


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _file(batches: Iterator[pd.DataFrame], router: Router, probes: int) -> Iterator[pd.DataFrame]:
    for frame in batches:
        if len(frame):
            yield frame.assign(parts=list(router.rank(_matrix(frame["vector"]))[:, :probes].astype(np.int32)))


def _search(data: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The nearest ``count`` of one block for each of its queries."""
    columns = ["query_id", "vec_id", "score"]
    if data.empty or queries.empty:
        return pd.DataFrame({c: [] for c in columns})
    data = data.sort_values("vec_id")
    ids, vectors = data["vec_id"].to_numpy(), _matrix(data["vector"])
    lengths, unit, found = np.sqrt((vectors * vectors).sum(axis=1)), _unit(vectors), []
    for at in range(0, len(queries), 512):
        some = queries.iloc[at:at + 512]
        asked = _matrix(some["vector"])
        rough = _unit(asked) @ unit.T
        rough[some["vec_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
        take = min(count, len(ids))
        # Everything that may tie with the last place is scored again, the same way for every vector.
        least = np.partition(rough, len(ids) - take, axis=1)[:, len(ids) - take] - 1e-9
        for query_id, query, row, low in zip(some["vec_id"], asked, rough, least):
            near = np.flatnonzero((row >= low) & (row > -np.inf))
            score = (vectors[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[near], -score))[:count]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: Column, count: int, vec_id: str = "vec_id", vector: str = "embedding",
            aimed: float = AIMED_RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest found of every query.

    Queries are the rows for which ``is_query`` holds, an expression over
    ``vec_id``.  They are compared with all other rows; ``score`` is the
    cosine, and equal scores rank by smaller ``vec_id``.  Rows without a
    usable vector (see :func:`usable`) take no part.  Vectors must have one
    length and ids be distinct.  An empty table gives no rows.  Other input
    columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(usable(F.col("vector"))))
    # Of equal vectors no query can return more than the first few by id.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn(_matrix(sample["vector"]))
    probes = probes_needed(router, _matrix(sample["vector"]), aimed)
    schema = "vec_id long, vector array<double>, parts array<int>"
    filed = (distinct.mapInPandas(partial(_file, router=router, probes=1), schema)
             .select("vec_id", "vector", F.get("parts", F.lit(0)).alias("part")).checkpoint())
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    asked = rows.where(is_query).mapInPandas(partial(_file, router=router, probes=len(router.bias)), schema)
    # A query goes on to further parts until it has met enough vectors.
    size_of = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    met = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("seen"), F.array().cast("array<int>").alias("taken")),
                      lambda done, p: F.when((F.size(done["taken"]) < probes) | (done["seen"] < MIN_CANDIDATES), F.struct(
                          (done["seen"] + F.coalesce(size_of[p], F.lit(0))).alias("seen"),
                          F.concat(done["taken"], F.array(p)).alias("taken"))).otherwise(done))
    asked = asked.select("vec_id", "vector", F.explode(met["taken"]).alias("part")).checkpoint()
    blocks = {p: -(-n // BLOCK_ROWS) for p, n in sizes.items()}
    batches = {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in asked.groupBy("part").count().collect()}

    def number(of: dict[int, int]) -> Column:
        return F.coalesce(F.create_map(*[F.lit(x) for pair in of.items() for x in pair])[F.col("part")], F.lit(1))

    def spread(table: DataFrame, own: str, own_count: Column, other: str, other_count: Column) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_count).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), (other_count - 1).cast("int")))))

    if not batches:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    key = ["part", "block", "batch"]
    data = spread(filed, "block", number(blocks), "batch", number(batches))
    queries = spread(asked, "batch", number(batches), "block", number(blocks))
    found = (data.groupBy(*key).cogroup(queries.groupBy(*key))
             .applyInPandas(lambda a, b: _search(a, b, count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
