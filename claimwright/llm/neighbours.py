"""Distributed approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is quantized to a short learned binary code, and the hash tables over the code's substrings are partitioned
by code. Only codes are shuffled to them, and a query probes only the partitions that the pigeonhole principle cannot
prune:

1. Radius estimation probes a few buckets, widening for the queries that need it, to bound the distance to each query's
   k-th nearest code. The search radius is that bound plus a slack, calibrated so that a sample of the queries reaches
   the target recall against all rows. The radius therefore adapts to the size and distribution of the whole index.
2. Candidate retrieval returns every code within the radius exactly once.
3. Reranking sends the query vector only to the shards that contain a candidate, and computes exact scores.

Cost therefore scales with neighbourhood size rather than index size. Vectors with no cluster structure need a radius
that covers a fixed fraction of all codes. Skewed partitions and shards are split into tiles.

Identical vectors are deduplicated into one index entry, and identical queries into one search. Their ids are restored
at the end, so the cost of a duplicate group is linear in its size, even if it contains most of the rows and queries.

Input rows are ``(vec_id, embedding)``; other columns are ignored. Rows with a null id are dropped, as are vectors that
are null, all zero, or contain a null or non-finite component. For duplicate ids, the first vector in sort order is
kept. Shorter vectors are zero-padded. Ties are broken by the smaller id. If either input is empty, so is the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.llm.arrays import pack, find_run_starts, unpack
from claimwright.llm.binary_codes import BinaryQuantizer, hamming, fit_quantizer
from claimwright.llm.cells import map_tiles
from claimwright.llm.multi_index import Layout, Partition
from claimwright.llm.tasks import hash_sample, make_batch_udf
from claimwright.operators.joins import lookup_join
from claimwright.session import get_shuffle_partitions
from claimwright.sources.workspace import store

CODE_BITS = 128
TARGET_RECALL = 0.98

MAX_SAMPLE_ROWS = 8_192
CALIBRATION_QUERIES = 200

# Target average sizes. A tile may hold twice as many rows.
PARTITION_ROWS = 65_536
SHARD_ROWS = 32_768

# Query-side capacity of one tile.
TILE_QUERIES = 1_024
TILE_REQUEST_BYTES = 32 * 1024**2

# Additional bits flipped per substring in each round of radius estimation.
SCOUTING_STEP = 2

VISITS_PER_BATCH = 65_536

POSTINGS = "partition long, id long, load double, entries binary"
VISITS = "partition long, id long, code binary, radius int, limit int"
LEADERS = "trial int, by_code boolean, remoteness double, distance short"
DISTANCES = pa.schema(
    {"vec_id": pa.int64(), "distance": pa.int32(), "n_codes": pa.int64()}
)
SHORTLISTS = pa.schema({"vec_id": pa.int64(), "shard": pa.int32(), "ids": pa.binary()})
SCORES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """An index of distinct vectors, ``rows(vec_id, vector, shard)``, with codes packed into ``postings`` by partition.

    Each vector is identified by its smallest id, and ``copies(first_id, copy_id)`` maps that id to its duplicates.
    """

    rows: DataFrame
    copies: DataFrame
    postings: DataFrame
    n_rows: int
    n_shards: int
    layout: Layout
    coder: BinaryQuantizer
    dimension: int

    def search(
        self, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Return each query's approximate top k as ``(query_id, rank, vec_id, score)``, excluding its own id."""
        code = make_batch_udf(partial(_encode_vectors, self.coder), pa.binary())(
            "vector"
        )
        queries, duplicates = _deduplicate_vectors(
            store(self._prepared(queries).withColumn("code", code))
        )
        radii = self._with_radius(
            queries.select("vec_id", "code"),
            k + 1,
            self._slack(queries, k + 1, target_recall),
        )
        matches = self._probe(
            radii,
            F.col("radius"),
            partial(_build_candidate_lists, self.layout),
            SHORTLISTS,
        )
        candidates = (
            matches.repartition("vec_id")
            .groupBy("vec_id", "shard")
            .agg(F.listagg("ids").alias("ids"))
        )
        return self._nearest(
            store(candidates.join(queries.select("vec_id", "vector"), "vec_id")),
            duplicates,
            k,
        )

    def recall(self, results: DataFrame, queries: DataFrame, k: int) -> float | None:
        """Compute recall@k of ``results`` for these queries against a brute-force search."""
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(self.n_shards - 1)))
        queries, duplicates = _deduplicate_vectors(store(self._prepared(queries)))
        requests = queries.withColumns(
            {"shard": all_shards, "ids": F.lit(None).cast("binary")}
        )
        hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
        compared = self._nearest(requests, duplicates, k).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return compared.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).withColumn(
            "vector", _resize_vector(self.dimension)
        )

    def _slack(self, queries: DataFrame, k: int, target_recall: float) -> int:
        """Estimate from sampled queries how many bits beyond the k-th nearest code ``target_recall`` requires.

        The sample is compared with all rows in one pass, and only each query's nearest rows are shuffled.
        """
        trials = (
            queries.orderBy(F.xxhash64("vec_id"))
            .limit(CALIBRATION_QUERIES)
            .toArrow()["vector"]
        )
        if not (len(trials) and self.n_rows):
            return 0
        batch_top_k = self.rows.select("vector").mapInArrow(
            partial(_find_trial_neighbours, self.coder, _to_matrix(trials), k), LEADERS
        )
        rank = F.row_number().over(
            Window.partitionBy("trial", "by_code").orderBy("remoteness", "distance")
        )
        nearest = (
            batch_top_k.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
        )
        distances = nearest.sort_by([("by_code", "ascending"), ("trial", "ascending")])[
            "distance"
        ].to_numpy()
        neighbour_dists, code_dists = distances.reshape(2, len(trials), -1)
        return max(
            0,
            int(
                np.quantile(
                    neighbour_dists - code_dists.max(axis=1)[:, None],
                    target_recall,
                    method="higher",
                )
            ),
        )

    def _with_radius(self, queries: DataFrame, k: int, slack: int) -> DataFrame:
        """Add a search ``radius`` that extends at least ``slack`` bits beyond the k-th nearest code.

        Any k codes give an upper bound on that distance. A query keeps refining its bound while doing so is much
        cheaper than probing its current radius.
        """
        queries = queries.withColumn("radius", F.lit(self.layout.code_bits))
        n_flips = 1
        while True:
            probe_radius = self.layout.radius_covered(n_flips)
            pending = queries.filter(
                F.col("radius") > self.layout.radius_covered(n_flips + SCOUTING_STEP)
            )
            if pending.isEmpty():
                return queries
            histogram = self._probe(
                pending,
                F.lit(probe_radius),
                partial(_count_nearest_distances, self.layout, k),
                DISTANCES,
            )
            running_count = F.sum("n_codes").over(
                Window.partitionBy("vec_id").orderBy("distance")
            )
            at_least_k = histogram.withColumn("so_far", running_count).filter(
                F.col("so_far") >= min(k, self.n_rows)
            )
            bounds = at_least_k.groupBy("vec_id").agg(
                (F.min("distance") + slack).alias("bound")
            )
            bounded = queries.join(bounds, "vec_id", "left").withColumn(
                "radius", F.least("radius", "bound")
            )
            queries = store(bounded.drop("bound"))
            n_flips = n_flips + SCOUTING_STEP

    def _probe(
        self,
        queries: DataFrame,
        probe_radius: Column,
        tile_func: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Route each query code to the partitions needed for ``probe_radius`` and apply ``tile_func`` to each tile."""
        probes = queries.select("vec_id", "code", probe_radius, "radius").toDF(
            "id", "code", "radius", "limit"
        )
        visits = probes.mapInArrow(
            partial(_route_queries, self.layout), VISITS
        ).withColumn("load", F.lit(1 / TILE_QUERIES))
        return map_tiles(self.postings, visits, "partition", tile_func, schema)

    def _nearest(
        self, requests: DataFrame, query_duplicates: DataFrame, k: int
    ) -> DataFrame:
        """Rerank the candidates in ``requests(vec_id, vector, shard, ids)``. Null ``ids`` selects the whole shard.

        Duplicate queries share their k + 1 nearest rows, since each excludes at most one row: its own.
        """
        n_bytes = F.zeroifnull(F.octet_length("ids")) + 8 * F.size("vector") + 24 * k
        requests = requests.withColumnRenamed("vec_id", "id").withColumn(
            "load", n_bytes / TILE_REQUEST_BYTES
        )
        rows = self.rows.withColumnRenamed("vec_id", "id").withColumn(
            "load", F.lit(0.5 / SHARD_ROWS)
        )
        results = _select_top_k(
            map_tiles(rows, requests, "shard", partial(_rerank, k + 1), SCORES), k + 1
        )
        # Ties favour the smaller id, so only the first k duplicates can rank. Spark applies this limit before the shuffle.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("first_id").orderBy("copy_id")
        )
        if not self.copies.isEmpty():
            top_duplicates = store(
                self.copies.withColumn("place", duplicate_rank).filter(
                    F.col("place") <= k
                )
            )
            results = _select_top_k(
                _expand_to_duplicates(results, "vec_id", top_duplicates), k + 1
            )
        if not query_duplicates.isEmpty():
            results = _expand_to_duplicates(results, "query_id", query_duplicates)
        return _select_top_k(results.filter(F.col("query_id") != F.col("vec_id")), k)


def build_index(
    vectors: DataFrame,
    code_bits: int = CODE_BITS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> VectorIndex:
    """Fit the quantizer on at most ``max_sample_rows`` vectors, sampled by id hash, and index all vectors."""
    if code_bits <= 0 or code_bits % 64:
        raise ValueError(
            f"the code length must be a multiple of 64 bits, not {code_bits}"
        )
    rows, duplicates = _deduplicate_vectors(store(_clean_vectors(vectors)))
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda total, value: total + value * value)
    )
    n_rows, dimension, max_norm = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    n_shards = max(
        math.isqrt(get_shuffle_partitions(vectors.sparkSession)),
        math.ceil(n_rows / SHARD_ROWS),
    )
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    rows = rows.withColumns({"vector": _resize_vector(dimension or 1), "shard": shard})
    sample = (
        _to_matrix(
            hash_sample(rows, "vec_id", n_rows, max_sample_rows).toArrow()["vector"]
        )
        if n_rows
        else np.eye(1)
    )
    coder = fit_quantizer(sample, max_norm or 1.0, code_bits)
    layout = Layout.for_rows(n_rows, code_bits, PARTITION_ROWS)
    postings = store(rows.mapInArrow(partial(_build_postings, coder, layout), POSTINGS))
    return VectorIndex(
        rows, duplicates, postings, n_rows, n_shards, layout, coder, sample.shape[1]
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this one comparison rules out both.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into each vector's smallest-id row and a ``(first_id, copy_id)`` map of duplicates."""
    digests = rows.select(
        "vec_id",
        F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("digest"),
    )
    groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("size")
    )
    duplicate_groups = store(groups.filter(F.col("size") > 1))
    if duplicate_groups.isEmpty():
        return rows, duplicate_groups.select(
            "first_id", F.col("first_id").alias("copy_id")
        ).limit(0)
    duplicates = lookup_join(digests, duplicate_groups, ["digest"]).filter(
        F.col("vec_id") != F.col("first_id")
    )
    duplicates = store(duplicates.select("first_id", F.col("vec_id").alias("copy_id")))
    # Force a sort-merge join: ids compress so well that Spark would underestimate their size and broadcast them.
    return (
        store(
            rows.join(
                duplicates.hint("merge"),
                F.col("vec_id") == F.col("copy_id"),
                "left_anti",
            )
        ),
        duplicates,
    )


def _expand_to_duplicates(
    results: DataFrame, id_col: str, duplicates: DataFrame
) -> DataFrame:
    """Repeat each result for every duplicate of its ``id_col``.

    The join can be skewed: one vector may appear in very many results, and one query may have very many duplicates.
    """
    results = store(results)
    duplicates = duplicates.select(F.col("first_id").alias(id_col), "copy_id")
    skewed, lookup = (
        (results, duplicates) if id_col == "vec_id" else (duplicates, results)
    )
    return results.unionByName(
        lookup_join(skewed, lookup, [id_col])
        .drop(id_col)
        .withColumnRenamed("copy_id", id_col)
    )


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _resize_vector(dimension: int) -> Column:
    return F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), dimension - F.size("vector"))),
        1,
        dimension,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _encode_vectors(coder: BinaryQuantizer, vectors: pa.Array) -> pa.Array:
    codes = coder.of_queries(_to_matrix(vectors))
    return pack(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])


def _codes(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack(queries["code"], np.uint64)[0].reshape(queries.num_rows, -1)


def _entry_dtype(layout: Layout) -> np.dtype:
    return np.dtype(
        [
            ("vec_id", np.int64),
            ("code", np.uint64, (layout.code_bits // 64,)),
            ("shard", np.int32),
        ]
    )


def _build_postings(
    coder: BinaryQuantizer, layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch of vectors and emit one packed posting list per partition that its codes map to."""
    for batch in batches:
        entries = np.empty(batch.num_rows, _entry_dtype(layout))
        entries["vec_id"], entries["shard"] = (
            batch["vec_id"].to_numpy(),
            batch["shard"].to_numpy(),
        )
        entries["code"] = coder.of_rows(_to_matrix(batch["vector"]))
        for partitions in layout.addresses(entries["code"])[0].T:
            order = np.argsort(partitions)
            offsets = np.append(find_run_starts(partitions[order]), len(order))
            first_rows = order[offsets[:-1]]
            loads = np.diff(offsets) * 0.5 / PARTITION_ROWS
            columns = [
                partitions[first_rows],
                entries["vec_id"][first_rows],
                loads,
                pack(entries[order], offsets),
            ]
            yield pa.record_batch(columns, ["partition", "id", "load", "entries"])


def _find_trial_neighbours(
    coder: BinaryQuantizer,
    trials: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each calibration query's top k rows per batch, by inner product and by code, with Hamming distances."""
    trial_codes = coder.of_queries(trials)
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        n_nearest = min(k, batch.num_rows)
        codes, trial_ids = coder.of_rows(vectors), np.arange(
            len(trials), dtype=np.int32
        ).repeat(n_nearest)
        distances = np.array([hamming(codes, code) for code in trial_codes])
        for by_code, sort_keys in (
            (False, -trials @ vectors.T),
            (True, distances.astype(float)),
        ):
            nearest = (
                trial_ids,
                np.argpartition(sort_keys, n_nearest - 1)[:, :n_nearest].ravel(),
            )
            columns = [
                trial_ids,
                np.full(len(trial_ids), by_code),
                sort_keys[nearest],
                distances[nearest],
            ]
            yield pa.record_batch(
                columns, ["trial", "by_code", "remoteness", "distance"]
            )


def _route_queries(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query row once per partition that it must probe."""
    for batch in batches:
        buffer, n_buffered = [], 0
        for n_processed, partitions in enumerate(
            layout.visits(_codes(batch), batch["radius"].to_numpy()), 1
        ):
            buffer.append(partitions)
            n_buffered += len(partitions)
            if n_buffered >= VISITS_PER_BATCH or n_processed == batch.num_rows:
                replicated = batch.take(
                    np.arange(n_processed - len(buffer), n_processed).repeat(
                        list(map(len, buffer))
                    )
                )
                yield replicated.add_column(
                    0, "partition", pa.array(np.concatenate(buffer))
                )
                buffer, n_buffered = [], 0


def _probe_tile(
    layout: Layout, postings: pa.Table, visits: pa.Table
) -> tuple[np.ndarray, Iterator]:
    """Return a tile's entries and an iterator of each query's matches as ``(query_id, (rows, distances))``."""
    entries = unpack(postings["entries"], _entry_dtype(layout))[0]
    entries = entries[np.argsort(entries["shard"])]
    partition = Partition(layout, postings["partition"][0].as_py(), entries["code"])
    matches = partition.probe(
        _codes(visits), visits["radius"].to_numpy(), visits["limit"].to_numpy()
    )
    return entries, zip(visits["id"].to_pylist(), matches)


def _count_nearest_distances(
    layout: Layout, k: int, postings: pa.Table, visits: pa.Table
) -> pa.Table:
    """Count each query's matching codes by Hamming distance, up to the distance of the k-th nearest."""
    columns = []
    for query_id, (_, distances) in _probe_tile(layout, postings, visits)[1]:
        counts = np.bincount(distances)
        nonempty_bins = np.flatnonzero(counts[: counts.cumsum().searchsorted(k) + 1])
        columns.append(
            (
                np.full(len(nonempty_bins), query_id),
                nonempty_bins.astype(np.int32),
                counts[nonempty_bins],
            )
        )
    return pa.table([np.concatenate(column) for column in zip(*columns)], DISTANCES)


def _build_candidate_lists(
    layout: Layout, postings: pa.Table, visits: pa.Table
) -> pa.Table:
    """Return the packed candidate ids for each query and shard."""
    entries, matches = _probe_tile(layout, postings, visits)
    ids = entries["vec_id"].copy()
    shards = entries["shard"].copy()
    batches = []
    for query_id, (rows, _) in matches:
        rows = np.sort(rows)
        starts = find_run_starts(shards[rows])
        packed = pack(ids[rows], np.append(starts, len(rows)))
        batches.append(
            pa.record_batch(
                [np.full(len(starts), query_id), shards[rows[starts]], packed],
                SHORTLISTS,
            )
        )
    return pa.Table.from_batches(batches, SHORTLISTS)


def _rerank(k: int, shard: pa.Table, requests: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    results = []
    for query_id, query, packed_ids in zip(
        requests["id"].to_numpy(), _to_matrix(requests["vector"]), requests["ids"]
    ):
        candidate_ids = (
            np.sort(np.frombuffer(packed_ids.as_py(), np.int64))
            if packed_ids.is_valid
            else ids
        )
        rows = np.minimum(ids.searchsorted(candidate_ids), len(ids) - 1)
        rows = rows[ids[rows] == candidate_ids]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top_k = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table([np.concatenate(column) for column in zip(*results)], SCORES)
