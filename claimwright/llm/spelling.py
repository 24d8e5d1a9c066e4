"""Group rare spelling variants under a frequent word at edit distance 1, using dense prefix-suffix tiling.

Two distinct words differ by one insertion, deletion or substitution if and only if their common prefix and suffix
lengths sum to at least the longer word's length minus one. Blocks of words are encoded as padded code point matrices,
both forward and reversed, and both lengths are computed for a whole pair of blocks at a time.

Only blocks that can contain a matching pair are compared. A cell is defined by the longer word's length and a window
of possible edit positions, and holds the words that match on both sides of that window. Each word starts with its two
halves as windows, and an oversized cell's window is halved recursively. A single-position window allows one word per
letter, so cell size does not grow with the vocabulary. To avoid double counting, a pair is counted only in the cell
whose window contains its first mismatch.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import find_run_starts
from claimwright.llm.cells import map_cells, split_oversized_cells
from claimwright.llm.tasks import sanitized_text
from claimwright.sources.workspace import store

LETTERS = r"A-Za-zÀ-ÿ"

MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5

MAX_CELL_WORDS = 4_096
BLOCK_WORDS = 192

# Outside the Unicode code point range.
PADDING = 0x110000

NEIGHBOURS = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "form": pa.string(),
        "form_n": pa.int64(),
    }
)


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, lowercasing only A-Z.

    ``letters`` is the body of a regex character class. Every row is processed regardless of its id; null text yields
    no words.
    """
    matches = F.regexp_extract_all(
        sanitized_text(), F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    # ASCII fast path: ``lower`` gives the same result as ``translate`` without a per-character lookup.
    lowered = F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
    translated = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return occurrences.withColumn("word", lowered.otherwise(translated))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: float = FORM_RATIO,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word that meets ``min_length`` and ``min_count``.

    ``occurrences`` has one row per occurrence of a ``word``, so duplicate rows count toward ``n``. Null words and all
    other columns are ignored, words may have any length, and empty input produces empty output. ``n_near`` counts the
    neighbours at edit distance 1. The most frequent neighbour, with ties broken by code point order, is the word's
    preferred spelling, ``form``, if it occurs at least ``form_ratio`` times as often; otherwise ``form`` and ``form_n``
    are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.
    """
    if form_ratio <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, so the ratio cannot be {form_ratio}"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = store(word_counts.filter(F.col("n") >= min_count))
    cells = split_oversized_cells(
        _halve_windows(_init_windows(words)), _halve_windows, MAX_CELL_WORDS
    )
    best_neighbour = F.min(
        F.struct((-F.col("form_n")).alias("rarity"), "form", "form_n")
    ).alias("best")
    neighbours = (
        map_cells(cells, _summarize_neighbours, NEIGHBOURS)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour)
    )
    form = F.when(F.col("best.form_n") >= form_ratio * F.col("n"), F.col("best"))
    variants = words.join(neighbours, "word", "left").select(
        "word",
        form["form"].alias("form"),
        F.coalesce(form["form"], "word").alias("root"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["form_n"].alias("form_n"),
    )
    return _resolve_roots(store(variants), form_ratio)


def _init_windows(words: DataFrame) -> DataFrame:
    """Emit two full-width windows per word: as the longer or equal-length word of a pair, and as the shorter one."""
    length = F.length("word")
    exploded = words.withColumn("longer", F.explode(F.array(length, length + 1)))
    return exploded.withColumns({"start": F.lit(0), "end": F.col("longer")})


def _halve_windows(rows: DataFrame) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    middle = F.shiftright(start + end, 1)
    halves = rows.select(
        "word",
        "n",
        "longer",
        F.stack(F.lit(2), start, middle, middle, end).alias("start", "end"),
    )
    cell_key = F.xxhash64(
        "longer",
        start,
        end,
        F.left("word", start),
        F.right("word", F.col("longer") - end),
    )
    return halves.filter(start < end).withColumns(
        {"cell": cell_key, "is_final": end - start == 1}
    )


def _resolve_roots(variants: DataFrame, form_ratio: float) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow by at least ``form_ratio`` per hop, which bounds the iterations."""
    max_count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    max_chain_length = math.log(max_count_ratio, form_ratio) + 0.5
    for _ in range(math.ceil(math.log2(max(1, int(max_chain_length))))):
        next_roots = (
            variants.filter(F.col("form").isNotNull())
            .select("word", "root")
            .toDF("root", "onward")
        )
        updated = variants.join(next_roots, "root", "left").withColumn(
            "root", F.coalesce("onward", "root")
        )
        variants = store(updated.select(*variants.columns))
    return variants


def _summarize_neighbours(bucket: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour per cell. Pairs are aggregated within the task."""
    _, cell_indices, cell_sizes = np.unique(
        bucket["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    sort_keys = [
        ("longer", "ascending"),
        ("cell", "ascending"),
        ("n", "descending"),
        ("word", "ascending"),
    ]
    rows = bucket.filter(cell_sizes[cell_indices] > 1).sort_by(sort_keys)
    n_neighbours = np.zeros(rows.num_rows, np.int64)
    best_indices = np.full(rows.num_rows, rows.num_rows)
    run_starts = find_run_starts(rows["longer"].to_numpy()).tolist()
    for start, stop in zip(run_starts, [*run_starts[1:], rows.num_rows]):
        for left_indices, right_indices in _find_near_pairs(rows[start:stop]):
            for sources, targets in (
                (start + left_indices, start + right_indices),
                (start + right_indices, start + left_indices),
            ):
                np.add.at(n_neighbours, sources, 1)
                np.minimum.at(best_indices, sources, targets)
    matched_indices = np.flatnonzero(n_neighbours)
    forms = rows.take(best_indices[matched_indices])
    return pa.table(
        [
            rows["word"].take(matched_indices),
            n_neighbours[matched_indices],
            forms["word"],
            forms["n"],
        ],
        NEIGHBOURS,
    )


def _find_near_pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs at edit distance 1, tile by tile. ``rows`` must share ``longer`` and be sorted by cell."""
    longer_length = rows["longer"][0].as_py()
    cells = rows["cell"].to_numpy()
    lengths = pc.utf8_length(rows["word"]).to_numpy()
    window_ends = rows["end"].to_numpy()
    forward, backward = _code_point_matrices(
        rows["word"].to_pylist(), lengths, longer_length
    )
    row_indices = np.arange(len(cells), dtype=np.int32)
    cell_ends = cells.searchsorted(cells, "right").astype(np.int32)
    is_longer = lengths == longer_length
    for left_start in range(0, len(cells), BLOCK_WORDS):
        left = slice(left_start, left_start + BLOCK_WORDS)
        for right_start in range(left_start, cell_ends[left][-1], BLOCK_WORDS):
            right = slice(
                right_start, min(right_start + BLOCK_WORDS, cell_ends[left][-1])
            )
            is_candidate = (row_indices[left, None] < row_indices[right]) & (
                row_indices[right] < cell_ends[left, None]
            )
            is_candidate &= is_longer[left, None] | is_longer[right]
            prefix_lengths = _common_prefix_lengths(
                forward[:, left], forward[:, right], is_candidate
            )
            is_candidate &= prefix_lengths < window_ends[left, None]
            suffix_lengths = _common_prefix_lengths(
                backward[:, left], backward[:, right], is_candidate
            )
            left_indices, right_indices = np.nonzero(
                is_candidate & (prefix_lengths + suffix_lengths >= longer_length - 1)
            )
            yield left_start + left_indices, right_start + right_indices


def _code_point_matrices(
    words: list[str], lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices, with one padded column per word."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    is_filled = np.arange(width) < lengths[:, None]
    forward, backward = np.full((2, width, len(words)), PADDING, np.uint32)
    forward.T[is_filled] = code_points
    backward[::-1].T[is_filled[:, ::-1]] = code_points
    return forward, backward


def _common_prefix_lengths(
    left_matrix: np.ndarray, right_matrix: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each candidate pair of columns from the two matrices."""
    is_matching = is_candidate.copy()
    lengths = np.zeros(is_candidate.shape, np.min_scalar_type(2 * len(left_matrix)))
    for left, right in zip(left_matrix, right_matrix):
        is_matching &= left[:, None] == right
        if not is_matching.any():
            break
        lengths += is_matching.view(np.uint8)
    return lengths
