"""Encode documents to BPE token ids and decode them, matching the output of the ``tokenizers`` library.

Each task runs its documents through a streaming transducer, so no shuffle is needed. Special tokens are recognised in
the text but never added. Rows are processed independently, regardless of id. Empty input produces empty output.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.bpe_stream import NO_TOKEN, StreamDecoder, StreamEncoder
from claimwright.llm.bpe_tables import BpeTables, load_tables
from claimwright.llm.tasks import make_batch_udf, sanitized_text

DECODE_STEP = 65_536


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add a ``token_ids`` column. Null or empty text produces an empty array."""
    encode_udf = make_batch_udf(
        partial(_encode, load_tables(tokenizer_path)), pa.list_(pa.int32())
    )
    return docs_df.withColumn("token_ids", encode_udf(sanitized_text()))


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping null and unknown ids and treating null arrays as empty."""
    decode_udf = make_batch_udf(
        partial(_decode, load_tables(tokenizer_path)), pa.string()
    )
    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", F.array()))
    )


def _encode(tables: BpeTables, texts: pa.Array) -> pa.Array:
    ids, offsets = StreamEncoder(tables).encode(texts.to_pylist())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode(tables: BpeTables, id_lists: pa.Array) -> pa.Array:
    decoder, texts = StreamDecoder(tables), []
    for id_list in id_lists:
        ids = id_list.values
        ids = (ids.fill_null(NO_TOKEN) if ids.null_count else ids).to_numpy()
        stops = range(DECODE_STEP, len(ids) + DECODE_STEP, DECODE_STEP)
        texts.append(
            "".join(
                decoder.feed(ids[stop - DECODE_STEP : stop], stop >= len(ids))
                for stop in stops
            )
        )
    return pa.array(texts, pa.string())
