"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are collapsed into one node. Nodes that match on a band share a bucket, whose
leader is the node with the smallest set. All buckets with the same leader form a candidate group. A group's sets are
compared exactly within a task, which returns a spanning forest of the matches instead of every matching pair.

A candidate group too large for one task is split into cells that each include the leader. This resolves large clusters
of near-duplicates in linear time, and counting unshared shingles does the same for documents that share only boilerplate.
Any nodes still outside the group's largest component are then compared with the rest cell by cell, so no edge is missed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from twinledger.llm import arrays
from twinledger.llm.frames import (
    KEY_COLUMNS,
    Batches,
    StagingContext,
    broadcast_if_small,
    to_keyed_text,
    to_keyed_rows,
    stage_result,
    drop_rejected,
)
from twinledger.llm.repeats import count_singleton_keys
from twinledger.llm.sketching import (
    band_keys,
    fast_sketches,
    cluster_by_similarity,
    shingle_sets,
)
from twinledger.operators.graph import connected_components
from twinledger.operators.joins import lookup_join

_SLICE_BYTES = 2**19
# A shingle set occupies one slot in a cell per this many shingles. The `places` column holds its slot count.
_SHINGLES_PER_SLOT = 1024
_SLOTS_PER_SHARD = 256


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    A pair is compared if it collides in any of the `bands`. With the defaults, a pair at exactly 80 percent is missed
    with a probability of about 1 in 20 million. A cell holds about `cell_places` documents, or fewer if they are long.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    cell_places: int = 256


def near_duplicate_groups(
    docs: DataFrame, similarity: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the lowest id in the row's connected component, and `kept` is true if it equals `doc_id`.
    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width becomes
    a single shingle. A text that is null or has no words has no shingles and matches nothing.
    Duplicate rows get identical results. A null id is the lowest only if its component has no other id.
    Each text is loaded in full and needs about 20 times its size in memory. Empty input gives an empty result.
    Other columns are ignored.
    """
    groups = _find_groups(docs, similarity)
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep only the lowest-id row of each component, with all its columns, even if ids or rows are duplicated."""
    key_counts = (
        _find_groups(docs, similarity).groupBy(*KEY_COLUMNS, "is_first").count()
    )
    duplicate_keys = broadcast_if_small(key_counts.filter("is_first AND count > 1"))
    deduplicated = (
        to_keyed_rows(docs)
        .join(duplicate_keys, list(KEY_COLUMNS), "left_semi")
        .dropDuplicates(list(KEY_COLUMNS))
        .select("row.*")
    )
    return drop_rejected(docs, key_counts.filter("NOT is_first OR count > 1")).union(
        deduplicated
    )


def _find_groups(docs: DataFrame, similarity: NearDuplicateConfig) -> DataFrame:
    schema = "doc bigint, tag bigint, doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    with StagingContext(docs.sparkSession) as staging:
        sketches = staging.stage(
            to_keyed_text(docs).mapInArrow(
                partial(_compute_sketches, similarity=similarity), schema
            )
        )
        first_doc = F.min(struct(*KEY_COLUMNS, "doc_id", "n_shingles", "bands")).alias(
            "first"
        )
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )
        slots = least(
            ceil(col("n_shingles") / _SHINGLES_PER_SLOT),
            lit(max(similarity.cell_places // 2, 1)),
        )
        nodes = staging.stage(
            distinct_sets.withColumns(
                {"node": monotonically_increasing_id(), "places": slots}
            )
        )

        labelled = nodes.join(
            _label_components(nodes, to_keyed_text(docs), similarity, staging),
            "node",
            "left",
        )
        labelled = labelled.select(
            "digest", *KEY_COLUMNS, "doc_id", coalesce("label", "node").alias("label")
        )
        representatives = labelled.groupBy("label").agg(
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first")
        )
        representative_by_digest = lookup_join(
            labelled.select("digest", "label"), representatives, ["label"]
        )
        return stage_result(
            sketches.join(representative_by_digest, "digest", "left").selectExpr(
                *KEY_COLUMNS,
                "doc_id",
                "n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "first IS NULL OR first.doc = doc AND first.tag = tag AS is_first",
            )
        )


def _label_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: NearDuplicateConfig,
    staging: StagingContext,
) -> DataFrame:
    """Return every `node` that has a match, with the `label` of its connected component."""
    members = staging.stage(_candidate_group_members(nodes))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        *KEY_COLUMNS, "node"
    )
    texts = staging.stage(
        texts.join(candidates, list(KEY_COLUMNS)).select("node", "text").distinct()
    )

    cell_counts = members.groupBy("leader").agg(
        _cell_count(col("places"), similarity).alias("cells")
    )
    members = lookup_join(members, cell_counts, ["leader"])
    assigned_cells = when(
        col("node") == col("leader"), _all_buckets("cells")
    ).otherwise(array(_hash_bucket("cells")))
    cells = members.select(
        "leader",
        "node",
        col("node").alias("label"),
        "places",
        explode(assigned_cells).alias("cell"),
    )
    labels = connected_components(
        _links(*staging.stage_measured(cells, F.sum("places")), texts, similarity),
        staging,
    )

    unresolved = _unresolved_members(members.filter("cells > 1"), labels)
    unresolved, total_shingles = staging.stage_measured(unresolved, F.sum("n_shingles"))
    if not total_shingles:
        return labels
    overlapping = staging.stage(
        _filter_by_shingle_overlap(unresolved, total_shingles, texts, similarity)
    )
    cells, total_slots = staging.stage_measured(
        _outlier_comparison_cells(overlapping, similarity), F.sum("places")
    )
    if not total_slots:
        return labels
    return connected_components(
        labels.toDF("a", "b").union(_links(cells, total_slots, texts, similarity)),
        staging,
    )


def _candidate_group_members(nodes: DataFrame) -> DataFrame:
    """Pair each `leader` with every `node` in its buckets, including itself."""
    member_columns = ["node", "n_shingles", "places"]
    banded = nodes.select(*member_columns, explode("bands").alias("band"))
    leader = expr("min_by(node, shiftleft(n_shingles, 32) + hash(node)) AS leader")
    buckets = (
        banded.groupBy("band")
        .agg(leader, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(banded, buckets, ["band"])
        .select("leader", *member_columns)
        .distinct()
    )


def _unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of split candidate groups that still span multiple components, with their component `label`."""
    members = members.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    unresolved_groups = (
        members.groupBy("leader")
        .agg(expr("min(label) < max(label) AS is_mixed"))
        .filter("is_mixed")
    )
    return lookup_join(members, unresolved_groups, ["leader"], "left_semi")


def _filter_by_shingle_overlap(
    members: DataFrame,
    total_shingles: int,
    texts: DataFrame,
    similarity: NearDuplicateConfig,
) -> DataFrame:
    """Keep the members that share enough shingles with all other members combined to possibly reach the threshold."""
    emit_shingles = partial(_emit_shingles, width=similarity.shingle_words)
    singleton_counts = count_singleton_keys(
        texts.join(members, "node", "left_semi"), "node", emit_shingles, total_shingles
    )
    has_enough_overlap = f"100 * (n_shingles - coalesce(lone_keys, 0)) >= {similarity.percent} * n_shingles"
    return members.join(singleton_counts, "node", "left").filter(has_enough_overlap)


def _outlier_comparison_cells(
    members: DataFrame, similarity: NearDuplicateConfig
) -> DataFrame:
    """Assign cells so that each member outside its candidate group's largest component is compared with the whole group."""
    component_sizes = members.groupBy("leader", "label").agg(
        F.sum("places").alias("places")
    )
    grids = component_sizes.groupBy("leader").agg(
        F.max(struct("places", "label"))["label"].alias("largest"),
        ceil((F.sum("places") - F.max("places")) / similarity.cell_places).alias(
            "lines"
        ),
        _cell_count(col("places"), similarity).alias("columns"),
    )
    # The cells form a grid. Every node is replicated across one column, and each outlier also across one row (`lines`).
    column_cells = transform(
        _all_buckets("lines"),
        lambda row: row * col("columns") + _hash_bucket("columns"),
    )
    row_cells = transform(
        _all_buckets("columns"),
        lambda column: _hash_bucket("lines") * col("columns") + column,
    )
    assigned_cells = when(col("label") == col("largest"), column_cells).otherwise(
        array_union(column_cells, row_cells)
    )
    members = lookup_join(members, grids.filter("lines > 0"), ["leader"])
    return members.select(
        "leader", "node", "label", "places", explode(assigned_cells).alias("cell")
    )


def _cell_count(places: Column, similarity: NearDuplicateConfig) -> Column:
    return ceil(F.sum(places) / similarity.cell_places)


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64("node"), col(count))


def _all_buckets(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _links(
    cells: DataFrame, places: int, texts: DataFrame, similarity: NearDuplicateConfig
) -> DataFrame:
    """Return edges (`a`, `b`) between labels by comparing the full shingle sets in each cell. Small cells share a shard."""
    shard_id = pmod(xxhash64("leader", "cell"), lit(places // _SLOTS_PER_SHARD + 1))
    shards = cells.join(texts, "node").groupBy(shard_id)
    return shards.applyInArrow(
        lambda rows: _verify_candidates(rows, similarity), "a bigint, b bigint"
    )


def _compute_sketches(batches: Batches, similarity: NearDuplicateConfig) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "text"):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        keys = band_keys(
            fast_sketches(shingles, offsets, similarity.bands * similarity.band_rows),
            similarity.band_rows,
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        bands = arrays.to_list_array(
            keys.ravel(), np.arange(len(offsets)) * similarity.bands
        )
        id_columns = {name: batch[name] for name in (*KEY_COLUMNS, "doc_id")}
        yield pa.record_batch(
            id_columns
            | {"n_shingles": np.diff(offsets), "digest": digests, "bands": bands}
        )


def _emit_shingles(batches: Batches, width: int) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, _SLICE_BYTES, "text"):
        shingles, offsets = shingle_sets(batch["text"], width)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        yield pa.record_batch({"key": shingles.view(np.int64), "node": nodes})


def _verify_candidates(rows: pa.Table, similarity: NearDuplicateConfig) -> pa.Table:
    rows = rows.sort_by(
        [("leader", "ascending"), ("cell", "ascending"), ("node", "ascending")]
    )
    shingles, offsets = shingle_sets(
        rows["text"].combine_chunks(), similarity.shingle_words
    )
    labels = rows["label"].to_numpy()
    set_sizes = np.diff(offsets)
    roots = np.arange(len(rows))
    for start, end in pairwise(
        arrays.run_offsets(rows["leader"].to_numpy(), rows["cell"].to_numpy())
    ):
        cell_shingles = shingles[offsets[start] : offsets[end]]
        roots[start:end] = start + cluster_by_similarity(
            cell_shingles, set_sizes[start:end], similarity.percent
        )
    src, dst = np.unique(
        np.stack([labels[roots], labels])[:, labels != labels[roots]], axis=1
    )
    return pa.table({"a": src, "b": dst})
