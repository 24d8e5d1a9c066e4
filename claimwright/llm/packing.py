"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Document chunks (pieces) are hash-partitioned into groups of a few thousand, each representative of the corpus's length
distribution, and every group is packed by bin completion. Grouping depends only on the data, so the sequences are the
same on any cluster.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.llm.arrays import lengths_to_offsets, pack, concat_ranges
from claimwright.llm.bin_completion import complete_bins
from claimwright.llm.bpe_stream import StreamEncoder
from claimwright.llm.bpe_tables import BpeTables, load_tables
from claimwright.llm.tasks import make_batch_udf, make_group_function, sanitized_text
from claimwright.sources.workspace import store

SEQUENCE_TOKENS = 2_048
END_ID = 0

GROUP_PIECES = 8_192
STEPS_PER_PIECE = 50

PIECE_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_bytes": pa.binary(),
    }
)
PLACEMENT_SCHEMA = "sequence_id long, offset long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, token_bytes)``, where ``token_bytes`` holds the token ids as little-endian
    32-bit integers. Each row is a separate document regardless of its id, and a null or empty text yields one piece
    containing only ``end_id``.
    """
    chunk_udf = make_batch_udf(
        partial(_chunk_texts, load_tables(tokenizer_path), capacity, end_id),
        pa.list_(PIECE_TYPE),
    )
    return docs.select("doc_id", chunk_udf(sanitized_text()).alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and a gapless ``offset`` within that sequence.

    Every row is assigned exactly once, including duplicates; pieces of equal length are assigned in ``doc_id`` and
    ``piece`` order. ``steps_per_piece`` limits only the search for a packing better than best fit. Raises ValueError
    if a length is null or not between 1 and ``capacity``. Empty input returns an empty result.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(1, math.ceil(n_pieces / group_pieces))
    group_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_groups))
    # The group id fills the high 32 bits, giving each group its own range of sequence ids.
    grouped = pieces.withColumn("sequence_id", F.shiftleft(group_id, 32)).groupBy(
        "sequence_id"
    )
    schema = StructType([*pieces.schema, *StructType.fromDDL(PLACEMENT_SCHEMA)])
    return grouped.applyInArrow(
        make_group_function(_pack_group, capacity, steps_per_piece), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, n_tokens, token_bytes, offsets)``; offsets mark piece starts."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "token_bytes")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_bytes = F.aggregate(
        "pieces.token_bytes", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    offsets = F.col("pieces.offset")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        token_bytes.alias("token_bytes"),
        offsets.alias("offsets"),
    )


def _chunk_texts(
    tables: BpeTables, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    token_ids, offsets = StreamEncoder(tables).encode(texts.to_pylist())
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens.repeat(n_pieces) - piece_indices * capacity, capacity)
    columns = [
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        pack(token_ids, lengths_to_offsets(lengths)),
    ]
    pieces = pa.StructArray.from_arrays(columns, type=PIECE_TYPE)
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(n_pieces), pa.int32()), pieces
    )


def _pack_group(capacity: int, steps_per_piece: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("doc_id", "descending"), ("piece", "descending")])
    lengths = pieces["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    packing = complete_bins(lengths, capacity, steps_per_piece * len(lengths))
    for sequence_id, sequence in enumerate(
        packing.bins, pieces["sequence_id"][0].as_py()
    ):
        offset = 0
        for length in sequence:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    result = pieces.drop_columns("sequence_id")
    return result.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
