"""Approximate nearest neighbours by cosine: multiprobe p-stable hashing with exact reranking.

Vectors are scaled to length one, where the nearest by cosine are the nearest by distance. A table
hashes a vector by ``FUNCTIONS`` random projections, each cut into ``CELLS`` cells. A query visits
the buckets of a table in order of the estimated chance that a neighbour lies there, until the
chances add up to what the wanted recall asks of each table. Candidates are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = 2
FUNCTIONS = 4
CELLS = 3
CELL_WIDTH = 1.0
RECALL = 0.98
#: Vectors that the usual cosine of a neighbour is estimated from, chosen by a hash of their id.
SAMPLE_ROWS = 2000
#: Vectors, or queries, of a bucket that are compared in one go.
BLOCK = 2048

_erf = np.vectorize(math.erf, otypes=[float])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def projections(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The table's random projections of the vectors, and where each projection's cells begin."""
    rng = np.random.default_rng((17, table))
    directions = rng.normal(size=(vectors.shape[1], FUNCTIONS))
    begins = (np.arange(CELLS) - CELLS / 2 + rng.uniform(-0.25, 0.25, (FUNCTIONS, 1))) * CELL_WIDTH
    return unit(vectors) @ directions, begins


def buckets(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's bucket of each vector; the outer cells have no outer end."""
    values, begins = projections(vectors, table)
    cells = (values[:, :, None] >= begins[None, :, 1:]).sum(axis=2)
    return cells @ CELLS ** np.arange(FUNCTIONS)


def probes(vectors: np.ndarray, table: int, cosine: float, share: float) -> list[np.ndarray]:
    """Buckets to visit for each query: the likeliest ones that together hold ``share`` of the neighbours.

    A neighbour at this cosine has ``cosine`` times the query's projection, give or take a normal
    amount of the length that is left.
    """
    values, begins = projections(vectors, table)
    edges = np.hstack([np.full((FUNCTIONS, 1), -np.inf), begins[:, 1:], np.full((FUNCTIONS, 1), np.inf)])
    off = (edges[None] - cosine * values[:, :, None]) / math.sqrt(max(1 - cosine**2, 1e-9))
    chance = np.diff((1 + _erf(off / math.sqrt(2))) / 2, axis=2)
    total = np.ones((len(vectors), 1))
    for i in range(FUNCTIONS):
        total = (chance[:, i, :, None] * total[:, None, :]).reshape(len(vectors), -1)
    order = np.argsort(-total, axis=1, kind="stable")
    reached = np.cumsum(np.take_along_axis(total, order, 1), axis=1)
    return [o[: int(np.searchsorted(r, share)) + 1] for o, r in zip(order, reached, strict=True)]


def nearest(ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and cosines of its ``k`` nearest vectors, ties to the smaller id.

    Matrix products pick the candidates; their cosines are then summed in one fixed order, so equal
    vectors get equal cosines wherever they stand.
    """
    norms, rough = np.linalg.norm(vectors, axis=1), unit(queries) @ unit(vectors).T
    found = []
    for i, query in enumerate(queries):
        rough[i, ids == own[i]] = -np.inf
        limit = np.partition(rough[i], -k)[-k] if len(ids) > k else -2.0
        near = np.flatnonzero(rough[i] >= max(limit - 1e-9, -2.0))
        cosines = (vectors[near] * query).sum(axis=1) / (norms[near] * np.linalg.norm(query))
        best = np.lexsort((ids[near], -cosines))[:k]
        found.append((ids[near][best], cosines[best]))
    return found


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed)).reshape(len(packed), -1)


def neighbour_cosine(vectors: np.ndarray, k: int) -> float:
    """Cosine that nine tenths of the vectors reach with their ``k`` nearest."""
    if len(vectors) <= k + 1:
        return 0.0
    cosines = unit(vectors) @ unit(vectors).T
    np.fill_diagonal(cosines, -1)
    return float(np.clip(np.quantile(np.partition(cosines, -k, axis=1)[:, -k], 0.1), 0, 1))


def together(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of a bucket's vectors with every block of queries that visit the bucket.

    A block is one row of up to megabytes, which Spark's size estimates don't see. The join is
    therefore always done by shuffling, so that the blocks never gather on the driver.
    """
    return vectors.hint("merge").join(queries, ["place", "bucket"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors of largest cosine for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``; rows of a query's own id are no candidates. Vectors
    that are null, zero or hold a null or a component that isn't finite take no part, nor do rows
    without an id. Rows that repeat exactly count once. About ``recall`` of the true neighbours are
    found; a query for which the visited buckets hold fewer than ``k`` vectors visits all of them.
    All vectors need the same length. Empty tables give an empty result.
    """

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        return rows.select("vec_id", values.alias("v")).where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct()

    everything, asked = usable(vectors), usable(queries)
    sample = everything.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toArrow()
    cosine = neighbour_cosine(np.array(sample["v"].to_pylist()), k) if len(sample) else 0.0
    share = 1 - (1 - recall) ** (1 / TABLES)

    def packed(values: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        matrix = values.flatten().to_numpy().reshape(len(values), -1)
        return matrix, [row.tobytes() for row in matrix]

    def place(every_bucket: bool | None):
        """Rows by table and bucket: a vector in its own, a query (not None) in those that it visits."""

        def place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b for b in batches if b.num_rows):
                matrix, rows = packed(batch["v"])
                for table in range(1 if every_bucket else TABLES):
                    if every_bucket is None:
                        visited = list(buckets(matrix, table)[:, None])
                    elif every_bucket:
                        visited = [np.arange(CELLS**FUNCTIONS)] * len(rows)
                    else:
                        visited = probes(matrix, table, cosine, share)
                    index = np.repeat(np.arange(len(rows)), [len(x) for x in visited])
                    at = pa.array(np.concatenate(visited).astype(np.int64))
                    yield pa.record_batch([pa.array(np.full(len(index), table, np.int32)), at, batch["vec_id"].take(pa.array(index)), pa.array(rows, pa.binary()).take(pa.array(index))], ["place", "bucket", "id", "v"])

        return place_batches

    placed = "place int, bucket long, id long, v binary"

    def blocks(rows: DataFrame, ids: str, values: str) -> DataFrame:
        """Rows of a bucket gathered in blocks of about BLOCK, dealt by a hash of the id."""
        sizes = rows.groupBy("place", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
        dealt = rows.join(F.broadcast(sizes), ["place", "bucket"]).groupBy("place", "bucket", F.pmod(F.xxhash64("id"), "n").alias("block"))
        return dealt.agg(F.collect_list(F.struct("id", "v")).alias("all")).select("place", "bucket", F.col("all.id").alias(ids), F.col("all.v").alias(values))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, own, asked_for = (batch[c][i].as_py() for c in ("ids", "vectors", "query_ids", "queries"))
                own = np.array(own)
                found = nearest(np.array(ids), _matrix(values), own, _matrix(asked_for), k)
                sizes = [len(x) for x, _ in found]
                yield pa.record_batch([pa.array(np.repeat(own, sizes)), pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([s for _, s in found]))], ["query_id", "vec_id", "score"])

    indexed = blocks(everything.mapInArrow(place(None), placed), "ids", "vectors")

    def search(these: DataFrame, every_bucket: bool) -> DataFrame:
        wanted = blocks(these.mapInArrow(place(every_bucket), placed), "query_ids", "queries")
        met = together(indexed, wanted).mapInArrow(compare, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    first = search(asked, False).checkpoint()
    full = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    return first.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(search(asked.join(full, "vec_id", "left_anti"), True))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
