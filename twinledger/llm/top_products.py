"""Exact top-k inner product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product", 2015.
Searching the bucket with the largest norms gives each query a score threshold. Dividing it by the norms gives
the minimum cosine similarity for each other bucket: above 1 the bucket is skipped, a high value allows pruning
on a few coordinates, and a low value allows only norm-based pruning. The remaining pairs are scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from twinledger.llm.arrays import group_indices, concat_ranges, run_offsets
from twinledger.llm.frames import stage_result

# Norms within one class differ by at most this factor.
_NORM_CLASS_RATIO = 1.05
# Number of candidates a task processes at a time, in descending norm order.
_TILE_SIZE = 512
_FOCUS_COORDINATES = 8
_COORDINATE_COSINE = 0.7
# Bounds are computed in floating point and widened by this relative tolerance, so rounding never prunes a result.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_QUERY_KEYS = ("query_id", "query_tag")
_MATCH_COLUMNS = (*_QUERY_KEYS, "vec_id", "score")


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * x) for each `embedding` with only non-null, finite values."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    vector = transform(embedding, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_size: int = 8192,
    block_size: int = 2048,
) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Each task holds about `block_size` queries and
    `bucket_size` candidates, even if many vectors have the same norm. Ties are broken by the smaller id,
    and a query never matches its own id.

    Rows with a null id, vector or component are dropped, and identical rows are deduplicated. Different vectors
    with the same id are searched separately. Vectors with fewer dimensions are zero-padded. Scores are exact
    but clamped to the bigint range. A query with no candidates returns no rows. Other columns are ignored.
    """
    queries = stage_result(_with_norms(queries))
    candidates = stage_result(_with_norms(candidates))
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    queries = queries.withColumnRenamed("vec_id", "query_id").withColumn(
        "query_tag", xxhash64("vector")
    )
    queries = queries.withColumn("block", pmod(F.hash(*_QUERY_KEYS), lit(num_blocks)))

    position, cumulative_counts = _estimate_positions(
        candidates, _norm_class(col("norm")), xxhash64("vec_id", "vector")
    )
    buckets = candidates.withColumn("bucket", floor(position / bucket_size))

    def search_buckets(probes: DataFrame) -> DataFrame:
        block_candidates = buckets.join(
            stage_result(probes.select("bucket", "block").distinct()), "bucket"
        )
        cogrouped = probes.groupBy("bucket", "block").cogroup(
            block_candidates.groupBy("bucket", "block")
        )
        schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        return cogrouped.applyInArrow(
            lambda query_table, candidate_table: _search_tile(
                query_table, candidate_table, k
            ),
            schema,
        )

    initial_top_k = stage_result(
        _top_k_per_query(
            search_buckets(
                queries.withColumns(
                    {"bar": lit(-math.inf), "bucket": lit(0).cast("bigint")}
                )
            ),
            k,
        )
    )
    thresholds = initial_top_k.filter(col("rank") == k).select(
        *_QUERY_KEYS, col("score").cast("double").alias("bar")
    )
    bounded_queries = stage_result(
        queries.join(thresholds, list(_QUERY_KEYS), "left").fillna({"bar": -math.inf})
    )

    # Group queries with a similar search depth into blocks, so low-norm candidates are replicated to few blocks.
    min_norm_class = _norm_class(
        coalesce(try_divide("bar", col("norm") * (1 + _TOLERANCE)), lit(0.0))
    )
    block = floor(
        _estimate_positions(bounded_queries, min_norm_class, xxhash64(*_QUERY_KEYS))[0]
        / block_size
    )
    last_bucket = floor(
        (zeroifnull(get(cumulative_counts, min_norm_class)) - 1) / bucket_size
    )
    bucket = explode(when(last_bucket >= 1, sequence(lit(1), last_bucket)))
    matches = initial_top_k.drop("rank").unionByName(
        search_buckets(
            bounded_queries.withColumn("block", block).withColumn("bucket", bucket)
        )
    )
    return _top_k_per_query(matches, k).select("query_id", "rank", "vec_id", "score")


def _estimate_positions(
    rows: DataFrame, norm_class: Column, row_hash: Column
) -> tuple[Column, Column]:
    """Estimate each row's position in descending class order without sorting.

    Returns the position and an array, indexed by class, of the number of rows in that class or a higher one.
    There are fewer than a thousand classes, so the counts are safe to collect.
    """
    class_counts = dict(rows.groupBy(norm_class).count().collect())
    counts_by_class_desc = [
        class_counts.get(class_id, 0)
        for class_id in range(max(class_counts, default=0) + 1, -1, -1)
    ]
    cumulative_counts = lit(np.cumsum(counts_by_class_desc)[::-1].tolist())
    class_offset = cumulative_counts[norm_class + 1]
    return (
        class_offset + pmod(row_hash, cumulative_counts[norm_class] - class_offset),
        cumulative_counts,
    )


def _with_norms(vectors: DataFrame) -> DataFrame:
    cleaned = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)"
    )
    cleaned = cleaned.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()
    return cleaned.withColumn(
        "norm", expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    )


def _norm_class(norm: Column) -> Column:
    return floor(log(_NORM_CLASS_RATIO, greatest(norm, lit(1.0)))).cast("int")


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` matches in one bucket for each query in one block, pruning by its score threshold (`bar`)."""
    query_idx, match_ids, match_scores = np.zeros((3, 0), np.int64)
    if not len(queries) or not len(candidates):
        return pa.table(dict.fromkeys(_MATCH_COLUMNS, match_scores))
    candidates = candidates.sort_by([("norm", "descending")])
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    query_matrix = _to_matrix(queries["vector"], width)
    candidate_matrix = _to_matrix(candidates["vector"], width)
    query_norms = queries["norm"].to_numpy()
    candidate_norms = candidates["norm"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    thresholds = queries["bar"].to_numpy().copy()

    for start in range(0, len(candidate_matrix), _TILE_SIZE):
        tile = slice(start, start + _TILE_SIZE)
        mask = prune_candidates(
            query_matrix,
            query_norms,
            thresholds,
            candidate_matrix[tile],
            candidate_norms[tile],
        )
        mask &= query_ids[:, None] != candidate_ids[tile]
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        if not len(rows):
            continue
        mask = mask[np.ix_(rows, columns)]
        columns = columns + start
        scores = _products(
            query_matrix[rows],
            candidate_matrix[columns],
            query_norms[rows].max() * candidate_norms[start],
        )
        kth = max(len(columns) - k, 0)
        mask &= (
            scores
            >= np.partition(np.where(mask, scores, _INT64_INFO.min), kth)[:, kth, None]
        )

        row, column = np.nonzero(mask)
        query_idx, match_ids = np.append(query_idx, rows[row]), np.append(
            match_ids, candidate_ids[columns[column]]
        )
        match_scores = np.append(match_scores, scores[row, column])
        order = np.lexsort((match_ids, ~match_scores, query_idx))
        rank = concat_ranges(1, np.diff(run_offsets(query_idx[order])))
        np.maximum.at(
            thresholds, query_idx[order[rank == k]], match_scores[order[rank == k]]
        )
        query_idx, match_ids, match_scores = (
            values[order[rank <= k]] for values in (query_idx, match_ids, match_scores)
        )
    return (
        queries.select(list(_QUERY_KEYS))
        .take(query_idx)
        .append_column("vec_id", [match_ids])
        .append_column("score", [match_scores])
    )


def prune_candidates(
    queries: np.ndarray,
    query_norms: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Return a mask of the query-vector pairs that may reach the query's threshold, using norm and coordinate bounds."""
    norm_products = np.outer(query_norms, norms)
    mask = norm_products * (1 + _TOLERANCE) >= thresholds[:, None]
    refine_idx = np.flatnonzero(
        mask.any(axis=1) & (thresholds > _COORDINATE_COSINE * query_norms * norms.max())
    )

    # Compute the partial product over each query's largest coordinates and bound the rest by the residual norms.
    selected_queries = queries[refine_idx].astype(float)
    vectors_t = np.ascontiguousarray(vectors.T, float)
    partial = 0.0
    query_residual = query_norms[refine_idx, None] ** 2
    vector_residual = norms**2
    for coord_idx in np.argsort(-np.abs(selected_queries))[:, :_FOCUS_COORDINATES].T:
        q = np.take_along_axis(selected_queries, coord_idx[:, None], 1)
        v = vectors_t[coord_idx]
        partial = partial + q * v
        query_residual = query_residual - q**2
        vector_residual = vector_residual - v**2
    upper_bound = (
        partial
        + np.sqrt(np.abs(query_residual * vector_residual))
        + _TOLERANCE * norm_products[refine_idx]
    )
    mask[refine_idx] &= upper_bound >= thresholds[refine_idx, None]
    return mask


def _products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that can represent values up to `max_magnitude`."""
    if max_magnitude < 2**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if max_magnitude < 2**62:
        return queries @ vectors.T
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T,
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[group_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
