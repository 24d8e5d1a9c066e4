"""Exact Jaccard self-join of documents on word shingles, using prefix filtering (Xiao et al., 2008).

1. Sort each document's shingles by ascending document frequency. Two sets can only meet the threshold if their short
   prefixes share a shingle, so documents whose prefix has only unique shingles, the majority, are pruned here.
2. Deduplicate documents with identical sets, keeping one representative.
3. Join on prefix shingles and apply the length, positional and suffix filters. For the suffix filter, each posting
   carries a short signature of its set, so rejected pairs are never shuffled or joined with the full sets.
4. Verify each remaining candidate pair once.

Shingles are compared by 64-bit fingerprints: for 1,000-word documents, a hash collision affects one pair in 18
trillion.

Rows with a null ``doc_id`` are ignored. Rows with the same ``doc_id`` form one document with the union of their
shingles. A text that is null or has no words has no shingles and matches nothing; a text shorter than a shingle is one
shingle. The threshold is inclusive. Empty input gives empty results.
"""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import distinct
from claimwright.llm.components import connected_components
from claimwright.llm.fingerprints import shingle_set
from claimwright.llm.frequencies import FrequencyLookup, map_with_frequencies
from claimwright.llm.suffix_filter import may_link, compute_signature
from claimwright.llm.tasks import make_batch_udf, text_bytes, unique_column_name
from claimwright.sources.workspace import store

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# A shingle is a hot key if it would generate more than this many candidate pairs per set.
CROWD_SIZE = 8
LEADER_PASSES = 4

# Each shingle's self-join is split into tiles of about TILE_SIZE x TILE_SIZE sets.
TILE_SIZE = 512

SHINGLE_SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "has_copies": pa.bool_(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
        "shared": pa.list_(pa.int64()),
    }
)


class SimilarPairs(NamedTuple):
    """``links(left_id, right_id, jaccard)`` between representatives, and ``members(doc_id, representative_id)``."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Identical sets are represented by their smallest doc id."""
    similarity = _as_fraction(threshold)
    documents, sets = _build_shingle_sets(docs, similarity, shingle_words)
    postings = store(
        _get_active_postings(
            _build_prefix_postings(sets, similarity).withColumn("group", F.col("id")),
            sets,
        )
    )
    pairs = _apply_suffix_filter(_generate_all_candidates(postings), similarity)
    links = _verified(pairs, sets, similarity).filter(F.col("jaccard").isNotNull())
    members = _label_documents(
        documents, sets.select("digest", F.col("id").alias("label"))
    )
    return SimilarPairs(
        store(links),
        members.select("doc_id", F.col("label").alias("representative_id")),
    )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labeling each connected component with its smallest id.

    The result is the same as with all similar pairs, but the cost of a near-duplicate group is linear in its size.
    Sets that share a hot shingle are first compared only with that shingle's leader. This connects most of them, and
    later passes join only sets that are not yet connected. Once the remaining pair count is at most the initial
    posting count, a final pass joins them all.
    """
    similarity = _as_fraction(threshold)
    return _assign_components(
        *_build_shingle_sets(docs, similarity, shingle_words), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group and those with a null id, with all columns.

    Rows with the same id and text are deduplicated, keeping an arbitrary one.
    """
    similarity = _as_fraction(threshold)
    join_key = unique_column_name()
    documents, sets = _build_shingle_sets(docs, similarity, shingle_words)
    duplicates = _assign_components(documents, sets, similarity).filter(
        F.col("doc_id") != F.col("component_id")
    )

    def join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return df.join(
            ids.select(F.col("doc_id").alias(join_key)),
            F.col("doc_id") == F.col(join_key),
            how,
        )

    retained_docs = join_on_doc_id(
        docs, store(duplicates.select("doc_id")), "left_anti"
    )
    docs_with_copies = documents.filter("has_copies")
    if docs_with_copies.isEmpty():
        return retained_docs
    deduplicated = join_on_doc_id(
        retained_docs, docs_with_copies, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_doc_id(retained_docs, docs_with_copies, "left_anti").union(
        deduplicated
    )


def _assign_components(
    documents: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    postings = _build_prefix_postings(sets, similarity)
    active_sets = sets
    checked_pairs = None
    components = None
    pair_budget = 0
    for passes_left in range(LEADER_PASSES, -1, -1):
        postings = store(
            _get_active_postings(_with_group(postings, components), active_sets)
        )
        is_hot = F.col("partners") > CROWD_SIZE
        n_active, n_hot, n_pairs = postings.agg(
            F.count("*"), F.count_if(is_hot), F.sum("partners")
        ).first()
        if not n_active:
            break
        pair_budget = pair_budget or n_active
        is_last_pass = not passes_left or not n_hot or n_pairs <= pair_budget
        is_hot &= F.lit(not is_last_pass)
        pairs = _generate_leader_candidates(postings.filter(is_hot)).union(
            _generate_all_candidates(postings.filter(~is_hot))
        )
        pairs = _apply_suffix_filter(pairs, similarity)
        if checked_pairs is not None:
            pairs = pairs.join(checked_pairs, ["left_id", "right_id"], "left_anti")
            active_sets = store(
                active_sets.join(postings.select("id").distinct(), "id", "left_semi")
            )
        scored_pairs = store(_verified(pairs, active_sets, similarity))
        checked_pairs = (
            scored_pairs if checked_pairs is None else checked_pairs.union(scored_pairs)
        )
        if scored_pairs.agg(F.count("jaccard")).first()[0]:
            components = connected_components(
                checked_pairs.filter(F.col("jaccard").isNotNull()).drop("jaccard")
            )
        if is_last_pass:
            break
        postings = postings.filter(is_hot & (F.col("id") != F.col("leader.id")))
        postings = postings.select("shingle", "id", "size", "reach", "previous")
    labels = _with_group(sets, components).select(
        "digest", F.col("group").alias("label")
    )
    return _label_documents(documents, labels).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_sets(
    docs: DataFrame, similarity: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the distinct sets of those that could match. All others have a null digest."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    sort_shingles = partial(_sort_shingles_by_frequency, similarity, shingle_words)
    documents = store(
        map_with_frequencies(
            texts, partial(shingle_set, shingle_words), sort_shingles, SHINGLE_SETS
        )
    )
    joinable = documents.filter(F.col("digest").isNotNull())
    representatives = (
        joinable.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    )
    sets = joinable.join(representatives, "doc_id", "left_semi").withColumnRenamed(
        "doc_id", "id"
    )
    return documents.drop("shared"), store(sets)


def _sort_shingles_by_frequency(
    similarity: Fraction,
    shingle_words: int,
    block: pa.Table,
    frequency_of: FrequencyLookup,
) -> pa.Table:
    """Return each set's size and shared shingles, rarest first. Unique shingles would sort first and are omitted."""
    texts_by_id = defaultdict(Counter)
    for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist()):
        texts_by_id[doc_id][text] += 1
    rows = []
    for doc_id, text_counts in texts_by_id.items():
        shingles = distinct(
            np.concatenate([shingle_set(shingle_words, text) for text in text_counts])
        )
        frequencies = frequency_of(shingles)
        is_shared = frequencies > 1
        row = {
            "doc_id": doc_id,
            "has_copies": text_counts.total() > len(text_counts),
            "size": len(shingles),
        }
        if np.count_nonzero(is_shared) >= max(1, math.ceil(similarity * len(shingles))):
            shared = shingles[is_shared]
            frequencies = frequencies[is_shared]
            row["shared"] = shared[np.argsort(frequencies, kind="stable")].view(
                np.int64
            )
            row["signature"] = compute_signature(len(shingles), shared, frequencies)
            row["digest"] = xxhash.xxh3_128_digest(shingles)
        rows.append(row)
    return pa.Table.from_pylist(rows, SHINGLE_SETS)


def _build_prefix_postings(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Build an inverted index with one row per set and shared shingle in its prefix.

    ``reach`` is the maximum size of a matching set if this is the first shingle they share: the shingles from this
    position onward must cover the minimum overlap that the two sizes require.
    """
    numerator, denominator = similarity.as_integer_ratio()
    n_shared = F.size("shared").cast("long")
    min_overlap = F.expr(f"({numerator} * size + {denominator - 1}) div {denominator}")
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    entries = F.arrays_zip(
        prefix.alias("shingle"),
        F.array_prepend(prefix, F.lit(None).cast("long")).alias("previous"),
    )
    postings = sets.select(
        "id",
        "size",
        n_shared.alias("n_shared"),
        F.posexplode(entries).alias("position", "step"),
    )
    max_match_size = F.expr(
        f"(n_shared - position) * {numerator + denominator} div {numerator} - size"
    )
    return postings.select(
        "id", "size", max_match_size.alias("reach"), "step.*"
    ).filter(F.col("shingle").isNotNull())


def _with_group(df: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add a ``group`` column with the current connected component of each ``id``."""
    if components is None:
        return df.withColumn("group", F.col("id"))
    joined = df.join(components, "id", "left")
    return joined.withColumn("group", F.coalesce("component_id", "id")).drop(
        "component_id"
    )


def _is_indexed() -> Column:
    """Check whether a posting can be the smaller set of a match. These postings form the shorter indexing prefix."""
    return F.col("reach") >= F.col("size")


def _get_active_postings(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the postings that could still connect two groups, with set signatures and per-shingle statistics.

    The statistics hold the shingle's largest group, the posting counts overall and in that group, and a leader: the
    set in which the shingle comes earliest relative to its size, which is the most likely to match the others. A
    shingle with the same predecessor in all its sets cannot be the first common shingle of any pair, so it is pruned.
    This removes most shingles.
    """
    centrality = (F.col("reach") / F.col("size")).alias("centrality")
    group_stats = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("n_all"),
        F.count_if(_is_indexed()).alias("n_indexed"),
        F.min("size").alias("least_size"),
        F.max(F.struct(centrality, "id", "size", "reach", "group")).alias("leader"),
        _single_value_or_null("previous"),
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.sum("n_all").alias("n_all"),
        F.sum("n_indexed").alias("n_indexed"),
        F.min("least_size").alias("least_size"),
        F.max("leader").alias("leader"),
        F.max(F.struct("n_all", "n_indexed", "group")).alias("largest"),
        _single_value_or_null("previous"),
    )
    shingle_stats = shingle_stats.filter(F.col("previous").isNull()).drop("previous")
    n_pairs = F.expr(
        "double(n_all) * n_indexed - double(largest.n_all) * largest.n_indexed"
    )
    shingle_stats = shingle_stats.filter(
        (F.col("n_all") > F.col("largest.n_all")) & (F.col("n_indexed") > 0)
    )
    shingle_stats = shingle_stats.withColumn("partners", n_pairs / F.col("n_all"))
    signatures = sets.select("id", "signature")
    shingle_stats = shingle_stats.withColumn("id", F.col("leader.id")).join(
        signatures, "id"
    )
    shingle_stats = shingle_stats.withColumn(
        "leader", F.col("leader").withField("signature", F.col("signature"))
    )
    # Materialize the statistics: Spark splits skewed keys in a sort-merge join only if no aggregate feeds it directly.
    postings_with_stats = postings.join(
        store(shingle_stats.drop("id", "signature")).hint("merge"), "shingle"
    )
    return postings_with_stats.filter(F.col("reach") >= F.col("least_size")).join(
        signatures, "id"
    )


def _single_value_or_null(name: str) -> Column:
    """Aggregate a column to its only distinct value, or to null if it has several values or any nulls."""
    return F.when(
        (F.count(name) == F.count("*")) & (F.min(name) == F.max(name)), F.min(name)
    ).alias(name)


def _posting_struct() -> Column:
    return F.struct("id", "size", "reach", "group", "signature", "previous")


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the ids and signatures of the posting pairs ``(a, b)`` that pass the length and positional filters.

    ``reach`` is at most the set size divided by the threshold, so one comparison per direction applies both filters.
    """
    a, b = F.col("a"), F.col("b")
    candidates = pairs.filter(
        (a["group"] != b["group"])
        & (a["size"] <= b["reach"])
        & (b["size"] <= a["reach"])
    )
    ids = F.least(a["id"], b["id"]).alias("left_id"), F.greatest(
        a["id"], b["id"]
    ).alias("right_id")
    return candidates.select(
        *ids, a["signature"].alias("a_signature"), b["signature"].alias("b_signature")
    )


def _apply_suffix_filter(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the distinct pairs that pass the signature check. The filter runs in the tasks that generate the pairs."""
    passes_filter = make_batch_udf(partial(may_link, similarity), pa.bool_())(
        "a_signature", "b_signature"
    )
    return candidates.filter(passes_filter).select("left_id", "right_id").distinct()


def _generate_leader_candidates(postings: DataFrame) -> DataFrame:
    return _filter_candidate_pairs(
        postings.select(_posting_struct().alias("a"), F.col("leader").alias("b"))
    )


def _generate_all_candidates(postings: DataFrame) -> DataFrame:
    """Join indexed postings with all postings of the same shingle, salting the join key by tile.

    Indexed postings in the shingle's largest group get a separate join key (``inside_lane``) that only other groups
    probe, so pairs within that group are never generated.
    """

    def count_tiles(count: Column) -> Column:
        return F.greatest(F.ceil(count / TILE_SIZE), F.lit(1))

    def assign_tile(n_tiles: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n_tiles)

    def explode_tiles(n_tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_tiles - 1))

    in_largest_group = F.col("group") == F.col("largest.group")
    targets_largest = F.col("inside_lane")
    n_largest_indexed = F.col("largest.n_indexed")
    n_rows = count_tiles(
        F.when(targets_largest, n_largest_indexed).otherwise(
            F.col("n_indexed") - n_largest_indexed
        )
    )
    n_columns = count_tiles(
        F.col("n_all") - F.when(targets_largest, F.col("largest.n_all")).otherwise(0)
    )

    indexed = postings.filter(_is_indexed()).withColumn("inside_lane", in_largest_group)
    indexed = indexed.withColumn("tile_row", assign_tile(n_rows)).withColumn(
        "tile_column", explode_tiles(n_columns)
    )
    probes = postings.withColumn("inside_lane", F.explode(F.lit([False, True]))).filter(
        ~(targets_largest & in_largest_group)
    )
    probes = probes.withColumn("tile_row", explode_tiles(n_rows)).withColumn(
        "tile_column", assign_tile(n_columns)
    )

    join_keys = ["shingle", "inside_lane", "tile_row", "tile_column"]
    pairs = indexed.select(*join_keys, _posting_struct().alias("a")).join(
        probes.select(*join_keys, _posting_struct().alias("b")), join_keys
    )
    is_smaller = F.struct("a.size", "a.id") < F.struct("b.size", "b.id")
    has_same_predecessor = F.coalesce(
        F.col("a.previous") == F.col("b.previous"), F.lit(False)
    )
    return _filter_candidate_pairs(pairs.filter(is_smaller & ~has_same_predecessor))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Compute the exact ``jaccard`` similarity of each pair, or null if it is below the threshold."""
    for side in ("left", "right"):
        side_sets = sets.select("id", "size", "shared").toDF(
            f"{side}_id", f"{side}_size", f"{side}_shared"
        )
        pairs = pairs.join(side_sets, f"{side}_id")
    overlap = F.size(F.array_intersect("left_shared", "right_shared")).cast("long")
    pair_stats = pairs.withColumn("overlap", overlap).withColumn(
        "union", F.expr("left_size + right_size - overlap")
    )
    is_match = (
        F.col("overlap") * similarity.denominator
        >= F.col("union") * similarity.numerator
    )
    return pair_stats.select(
        "left_id",
        "right_id",
        F.when(is_match, F.col("overlap") / F.col("union")).alias("jaccard"),
    )


def _label_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels on digest to return ``(doc_id, size, label)``. Documents that cannot match use their own id."""
    singletons = documents.filter(F.col("digest").isNull()).select(
        "doc_id", "size", F.col("doc_id").alias("label")
    )
    return (
        documents.join(labels.hint("merge"), "digest")
        .select(*singletons.columns)
        .union(singletons)
    )
