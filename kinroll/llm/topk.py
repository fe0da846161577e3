"""Exact search for the vectors with the highest inner products, by MaxScore.

A dimension of a query is a term; its postings are the vectors with a value there.
The most that a term can add to a score is known from its postings' extremes.
The terms that can add least, and together not enough to reach the current k-th
best score, are not essential: the others are traversed first, and the rest are
probed only for vectors that can still get into the top k.  Vectors are held in
shards, each searched for all queries, and the shards' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinroll.llm.common import arrow_schema, as_batch, read_table

# A shard holds at least so many vectors, unless they would take more than ``SHARD_BYTES``.
SHARD_VECTORS = 8192
SHARD_BYTES = 1 << 26
# Scores that a task holds at once.
SCORES = 1 << 22
SCALE = 256
QUERY_STEP = 50
HITS = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``terms``: each component times ``scale``, rounded down.

    Vectors that are NULL, empty, or hold a NULL or non-finite component are left out.
    """
    x = F.col("embedding")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return vectors.where((F.size(x) > 0) & F.forall(x, finite) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("terms"))


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best vectors of one shard for each query, with exact scores."""
    order = np.argsort(ids, kind="stable")
    ids, found = ids[order], []
    postings = np.ascontiguousarray(vectors[order].T)
    # Products are exact in floating point up to 2**24 or 2**53, and fast; else integers are used.
    most = float(np.abs(postings).max(initial=0)) * float(np.abs(queries).max(initial=0)) * len(postings)
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    postings, queries = postings.astype(kind), queries.astype(kind)
    lowest, highest = postings.min(1), postings.max(1)
    step = max(1, SCORES // len(ids))
    for start in range(0, len(queries), step):
        found += search_block(ids, postings, lowest, highest, query_ids[start:start + step],
                              queries[start:start + step], k)
    return found


def search_block(ids: np.ndarray, postings: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
                 query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``search_shard`` for a few queries, whose essential terms are traversed together."""
    found, first = [], min(len(ids), 128 * k)
    bounds = np.maximum(queries * lowest, queries * highest)
    terms = np.argsort(-bounds, axis=1, kind="stable")
    rest = np.cumsum(np.take_along_axis(bounds, terms, 1)[:, ::-1], axis=1)[:, ::-1]
    # Scores of the first vectors give the score that a newcomer has to reach.
    sample = (queries @ postings[:, :first]).astype(np.float64 if queries.dtype != np.int64 else object)
    sample[query_ids[:, None] == ids[:first]] = -np.inf
    reach = np.sort(sample, axis=1)[:, -k] if first >= k else np.full(len(queries), -np.inf)
    # Terms that could add an eighth of it are traversed too: that costs less than to probe for many vectors.
    essential = np.maximum(1, (rest >= reach[:, None] / 8).sum(1))
    head = queries.copy()
    np.put_along_axis(head, terms, np.where(np.arange(len(postings)) < essential[:, None],
                                            np.take_along_axis(queries, terms, 1), 0), 1)
    for query_id, query, scores, order, left, least, begin in zip(
            query_ids, queries, head @ postings, terms, rest, reach, essential):
        more = left[begin] if begin < len(order) else 0
        live = np.flatnonzero(scores >= least - more)
        live = live[ids[live] != query_id]
        score = scores[live] + query[order[begin:]] @ postings[np.ix_(order[begin:], live)]
        if len(live) > k:
            # Ties go to the smaller id; rows are in order of id.
            edge = np.partition(score, -k)[-k]
            live, score = live[score >= edge], score[score >= edge]
        best = np.lexsort((live, -score))[:k]
        found += [(int(query_id), int(ids[live[b]]), int(score[b])) for b in best]
    return found


def shard_count(vectors: DataFrame, queries: DataFrame) -> int:
    """Shards for ``vectors``: each holds as many vectors as there are queries, within bounds.

    Every shard gets a copy of the queries; so the copies take no more room than the vectors.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("terms"))).first()
    fitting = max(1, SHARD_BYTES // (8 * (width or 1)))
    return max(1, -(-count // min(fitting, max(SHARD_VECTORS, queries.count()))))


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut where the shard changes or the queries begin."""
    for batch in batches:
        place = 2 * batch["shard"].to_numpy() + batch["asks"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def by_width(batches: list[pa.RecordBatch]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of ``batches``, for each length of vector."""
    rows = pa.Table.from_batches(batches)
    widths, found = pc.list_value_length(rows["terms"]).to_numpy(), {}
    for width in np.unique(widths):
        some = rows.filter(pa.array(widths == width))
        found[int(width)] = some["vec_id"].to_numpy(), pc.list_flatten(some["terms"]).to_numpy().reshape(-1, width)
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products.

    Both tables hold ``vec_id`` and integer ``terms``.  A vector is no match for the
    query with its own id, nor for one of another length; equal scores go to the
    smaller id.  Every query meets every shard once: a task reads the vectors of a
    shard, then the queries in batches.
    """
    count = shard_count(vectors, queries)
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("shard"),
                          F.lit(False).alias("asks"), "vec_id", "terms").unionByName(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("shard"),
                       F.lit(True).alias("asks"), "vec_id", "terms"))
    form = arrow_schema(HITS)

    def run(batches):
        at, held, shard = None, [], {}
        for batch in by_shard(batches):
            if batch["shard"][0].as_py() != at:
                at, held, shard = batch["shard"][0].as_py(), [], {}
            if not batch["asks"][0].as_py():
                held.append(batch)
                continue
            if held:
                held, shard = [], by_width(held)
            for width, (query_ids, asked) in by_width([batch]).items():
                if width in shard:
                    found = search_shard(*shard[width], query_ids, asked, k)
                    if found:
                        yield as_batch(dict(zip(("query_id", "vec_id", "score"), zip(*found))), form)

    hits = rows.repartitionById(count, "shard").sortWithinPartitions("shard", "asks").mapInArrow(run, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
