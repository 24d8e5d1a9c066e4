"""Split large CSV files into records in parallel, supporting line breaks inside quoted values.

A task that starts mid-file cannot know whether it starts inside quotes, so it speculatively parses its input split from
both initial states and merges adjacent lines with the same parse state into chunks. One summary row per split is then
used to resolve the actual initial state. Chunks of complete records need no shuffle; only fragments of multiline
records, which may cross split boundaries, are shuffled for reassembly.

A quote opens a value only at the start of a field, so the inch mark in ``5" needle`` is plain text.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.operators.joins import lookup_join
from claimwright.sources.workspace import store

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Without this limit, an unclosed quote would pull the rest of its file into a single task.
MAX_RECORD_BYTES = 64 * 1024**2

MAX_STRETCH_LINES = 128

_QUOTED_TEXT = '(?:[^"]|"")*'
_PLAIN_TEXT = '(?:[^,"][^,]*)?'
_ENDS_QUOTED = rf'\A(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT},)*"{_QUOTED_TEXT}\z'

# Parse state for one assumed initial state: records started so far in the split, and the start and end quote states.
_READING = "struct<n_begun: int, begins_quoted: boolean, ends_quoted: boolean>"
_STRETCHES = (
    f"file long, split long, text string, if_plain {_READING}, if_quoted {_READING}"
)

ParseState = dict[str, np.ndarray]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(is_header, record)`` for every record in the files at ``path``. Each file's first record is its header.

    The line ending (LF or CRLF) is detected from each file's header and normalized to LF inside values. Empty
    lines between records are skipped. The text is materialized once, compressed, in the shared folder.
    """
    lines = spark.read.text(path, lineSep="\n")
    tagged_lines = lines.select(
        F.xxhash64("_metadata.file_path"),
        "_metadata.file_block_start",
        F.make_valid_utf8("value"),
    )
    raw_chunks = tagged_lines.toDF("file", "split", "text").mapInArrow(
        _scan_splits, _STRETCHES
    )
    metadata_cols = {
        "position": F.monotonically_increasing_id(),
        "n_bytes": F.octet_length("text") + 1,
        "has_return": F.col("text").endswith("\r"),
    }
    chunks = _assign_record_numbers(store(raw_chunks.withColumns(metadata_cols)))

    fragments = chunks.filter("is_part").groupBy("file", "number")
    if (
        oversized := fragments.agg(F.sum("n_bytes").alias("n_bytes"))
        .filter(F.col("n_bytes") > MAX_RECORD_BYTES)
        .first()
    ):
        raise ValueError(
            f"{path}: record {oversized.number} has {oversized.n_bytes} bytes; is a quote left open?"
        )
    sorted_fragments = F.array_sort(
        F.collect_list(F.struct("split", "position", "text"))
    )
    multiline = fragments.agg(
        F.array_join(sorted_fragments["text"], "\n").alias("record")
    ).drop("file")
    single_line = chunks.filter(~F.col("is_part")).select(
        "number", F.explode(F.split("text", "\n")).alias("record")
    )
    return (
        single_line.filter(F.col("record") != "")
        .union(multiline)
        .select((F.col("number") == 1).alias("is_header"), "record")
    )


def _assign_record_numbers(chunks: DataFrame) -> DataFrame:
    """Add each chunk's last record ``number``, flag record fragments with ``is_part``, and normalize CRLF to LF."""
    parse_state = F.when(F.col("starts_quoted"), F.col("if_quoted")).otherwise(
        F.col("if_plain")
    )
    return lookup_join(
        chunks, store(_compute_split_start_states(chunks)), ["file", "split"]
    ).withColumns(
        {
            "number": F.col("n_earlier") + parse_state["n_begun"],
            "is_part": parse_state["begins_quoted"] | parse_state["ends_quoted"],
            "text": F.when(
                F.col("is_crlf"), F.regexp_replace("text", r"\r(?=\n|\z)", "")
            ).otherwise(F.col("text")),
        }
    )


def _compute_split_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each split's ``starts_quoted`` flag, record offset (``n_earlier``) and file-level ``is_crlf`` flag.

    Quote state propagates across a file's splits by the same rule as in ``_propagate_quote_state``.
    """
    splits = chunks.groupBy("file", "split").agg(
        F.max_by("if_plain.ends_quoted", "position").alias("from_plain"),
        F.max_by("if_quoted.ends_quoted", "position").alias("from_quoted"),
        F.max("if_plain.n_begun").alias("n_if_plain"),
        F.max("if_quoted.n_begun").alias("n_if_quoted"),
        F.min_by("has_return", "position").alias("has_return"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_plain = F.col("from_plain")
    from_quoted = F.col("from_quoted")
    is_flipped = F.col("is_flipped")
    base_state = F.last(
        F.when(from_plain == from_quoted, from_plain != is_flipped), ignorenulls=True
    ).over(preceding_window)
    n_started = F.when(F.col("starts_quoted"), F.col("n_if_quoted")).otherwise(
        F.col("n_if_plain")
    )
    return (
        splits.withColumn(
            "is_flipped",
            F.count_if(from_plain & ~from_quoted).over(preceding_window) % 2 == 1,
        )
        .withColumn("starts_quoted", F.coalesce(base_state, F.lit(False)) != is_flipped)
        .select(
            "file",
            "split",
            "starts_quoted",
            F.zeroifnull(F.sum(n_started).over(preceding_window)).alias("n_earlier"),
            F.first("has_return").over(file_window).alias("is_crlf"),
        )
    )


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse lines into chunks from both initial quote states. A task receives whole splits with lines in order."""
    slices = (
        batch_slice for batch in batches for batch_slice in _slice_batch_by_split(batch)
    )
    for _, split_slices in groupby(
        slices, lambda batch_slice: (batch_slice["file"][0], batch_slice["split"][0])
    ):
        running_states = {"if_plain": (0, False), "if_quoted": (0, True)}
        for lines in split_slices:
            transitions = _compute_quote_transitions(lines["text"])
            parse_states = {}
            is_nonempty = ~np.asarray(pc.is_in(lines["text"], pa.array(["", "\r"])))
            for name, (record_offset, is_quoted) in running_states.items():
                quoted = _propagate_quote_state(is_quoted, *transitions)
                n_started = record_offset + np.cumsum(
                    is_nonempty & ~quoted[:-1], dtype=np.int32
                )
                running_states[name] = n_started[-1], quoted[-1]
                parse_states[name] = {
                    "n_begun": n_started,
                    "begins_quoted": quoted[:-1],
                    "ends_quoted": quoted[1:],
                }
            yield _merge_adjacent_lines(lines, parse_states)


def _slice_batch_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    boundaries = (
        np.flatnonzero(
            np.diff(batch["file"].to_numpy()) | np.diff(batch["split"].to_numpy())
        )
        + 1
    )
    return [
        batch[start:end]
        for start, end in pairwise([0, *boundaries, batch.num_rows])
        if start < end
    ]


def _compute_quote_transitions(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside quotes, given an unquoted and a quoted start state respectively."""
    has_quote = np.asarray(pc.match_substring(lines, '"'))
    from_plain = np.zeros(len(lines), bool)
    from_quoted = np.ones(len(lines), bool)
    quote_lines = lines.filter(has_quote)
    from_plain[has_quote] = pc.match_substring_regex(quote_lines, _ENDS_QUOTED)
    from_quoted[has_quote] = pc.match_substring_regex(
        pc.utf8_replace_slice(quote_lines, 0, 0, '"'), _ENDS_QUOTED
    )
    return from_plain, from_quoted


def _propagate_quote_state(
    starts_quoted: bool, from_plain: np.ndarray, from_quoted: np.ndarray
) -> np.ndarray:
    """Return whether the parser is inside quotes at the start and after each line.

    A line that ends in the same state regardless of its start state resets the state. Any other line preserves or
    toggles it, so the current state is the state at the last reset XOR the parity of the toggles since then.
    """
    from_plain = np.append(starts_quoted, from_plain)
    from_quoted = np.append(starts_quoted, from_quoted)
    is_flipped = np.logical_xor.accumulate(from_plain & ~from_quoted)
    last_reset = np.maximum.accumulate(
        np.where(from_plain == from_quoted, np.arange(len(from_plain)), 0)
    )
    return (from_plain ^ is_flipped)[last_reset] ^ is_flipped


def _merge_adjacent_lines(
    lines: pa.RecordBatch, parse_states: dict[str, ParseState]
) -> pa.RecordBatch:
    """Merge adjacent lines with matching quote states. A split's first record stays separate as it may be a header."""
    group_keys = [np.arange(lines.num_rows) // MAX_STRETCH_LINES]
    for state in parse_states.values():
        group_keys += [
            state["n_begun"] == 1,
            state["begins_quoted"],
            state["ends_quoted"],
        ]
    end_indices = np.append(
        np.flatnonzero(np.diff(group_keys).any(axis=0)), lines.num_rows - 1
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, end_indices + 1), lines["text"].cast(pa.string())
        ),
        "\n",
    )
    columns = {
        "file": lines["file"].take(end_indices),
        "split": lines["split"].take(end_indices),
        "text": texts,
    }
    end_states = {
        name: pa.record_batch(state).take(end_indices).to_struct_array()
        for name, state in parse_states.items()
    }
    return pa.record_batch(columns | end_states)
