import hashlib
import json
import random
import unicodedata
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm.bpe import decode_documents, encode_documents
from claimwright.llm.bpe_pieces import _can_use_fast_path
from claimwright.llm.bpe_stream import MergeTransducer, StreamDecoder, StreamEncoder
from claimwright.llm.bpe_tables import load_tables, merge_list
from claimwright.llm.queries import read_corpus_table, token_round_trip
from claimwright.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    load_reference_tokenizer,
    tokenizer_path,
)

FRAGMENTS = [
    *"'lsre!1 \n\x1c\x85\xa0İΣ漢😀𝐀̸̣́가\U00010d50",
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|start",
        "oftext|>",
        "'ll",
        "Unbelievable",
        "!" * 9,
        " " * 9,
        "123456789",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tables = load_tables(tokenizer_path(request.param))
    return (
        StreamEncoder(tables),
        StreamDecoder(tables),
        load_reference_tokenizer(request.param),
    )


def assert_encoding_matches_reference(
    encoder, reference_tokenizer, texts, buffer_chars
):
    ids, offsets = encoder.encode(texts, buffer_chars)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=6).map("".join), max_size=3),
    st.integers(1, 40),
)
def test_encoding_matches_reference_for_any_buffer_size(both, texts, buffer_chars):
    assert_encoding_matches_reference(both[0], both[2], texts, buffer_chars)


def test_encodes_words_much_longer_than_window(both):
    rng = random.Random(0)
    texts = [
        "a" * 30_001,
        "".join(rng.choices("acgté", k=20_000)),
        "=" * 9_999 + "'s",
        " " * 9_000 + "x",
    ]
    assert_encoding_matches_reference(both[0], both[2], texts, 7_001)


def test_all_fast_path_characters_match_reference(both):
    characters = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    )
    text = " ".join(
        f"1{character}1"
        for character in characters
        if _can_use_fast_path(f"1{character}1")
    )
    assert _can_use_fast_path(text)
    assert_encoding_matches_reference(
        both[0], both[2], [text.replace("1 ", "a ")], 1_000_000
    )


def test_tokens_are_emitted_before_end_of_word():
    tables = load_tables()
    ids, _ = StreamEncoder(tables).feed(["ab" * 5_000], last_is_open=True)
    n_buffered = 10_000 - sum(len(tables.spellings[token_id]) for token_id in ids)
    assert tables.merge_list.lookahead <= n_buffered < 2 * tables.merge_list.lookahead


def test_lookahead_covers_chained_merges():
    # Merges that run from right to left make the first token depend on the very last byte.
    merges = merge_list(
        [(n, n + 1, 256 + n) for n in reversed(range(40))], range(256), range(256)
    )
    transducer = MergeTransducer(merges, min_window=1)
    data = np.tile(np.arange(41, dtype=np.uint8), 4)
    all_ids = transducer.run(data, np.array([0, len(data)]), last_is_open=False)[
        0
    ].tolist()
    assert all_ids == [0, *range(257, 296, 2)] * 4 and merges.lookahead == 41
    for n_read in range(1, len(data)):
        emitted_ids = transducer.run(
            data[:n_read], np.array([0, n_read]), last_is_open=True
        )[0].tolist()
        assert emitted_ids == all_ids[: len(emitted_ids)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 51_000), min_size=1))
def test_incremental_decoding_matches_reference(both, ids):
    parts = [
        both[1].feed(np.array([token_id]), position == len(ids))
        for position, token_id in enumerate(ids, 1)
    ]
    assert "".join(parts) == both[2].decode(ids, skip_special_tokens=False)


def test_rejects_non_streamable_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="safe on a stream"):
        load_tables(tmp_path / "other.json")


def test_edge_case_rows_round_trip(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, "twice"), (None, "twice"), "😀 long " * 40_000]
    )
    rows = decode_documents(encode_documents(docs, path), path).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in docs.collect()]
    assert_input_columns_preserved(rows)
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []
    invalid_docs = create_small_dataframe(
        spark, [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_documents(invalid_docs, path).collect()] == [
        "",
        "ab",
    ]


def test_token_round_trip_matches_reference(spark, small_dir):
    reference_tokenizer = load_reference_tokenizer()
    expected = []
    for doc in read_corpus_table(spark, small_dir).collect():
        ids = reference_tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(token_round_trip(spark, small_dir).collect()) == sorted(expected)
