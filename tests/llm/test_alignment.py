import base64
import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm import alignment, token_aligner
from claimwright.llm.alignment import (
    LOOKED_UP,
    SIZES,
    align_documents,
    count_links,
    parse_group_ids,
)
from claimwright.llm.perfect_hash import ABSENT, build_perfect_hash
from claimwright.llm.queries import read_corpus_table, token_alignment_report
from claimwright.llm.token_aligner import load_aligner
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    load_reference_tokenizer,
    generate_words,
    tokenizer_path,
)
from tests.support import assert_same_rows

FRAGMENTS = [*" \n\t\r\x1c\x7f\x85\xa0 　▁\0'é©漢あ😀�1."]
FRAGMENTS += [
    " ",
    " ",
    "   ",
    "'ll",
    "the",
    "ing",
    "2024",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]
FRAGMENTS += ["end.", "so,", "a;", "b:", "no!", "why?", "\nNext", ".com"]


@cache
def libraries():
    byte_tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )


def reference_alignment(text):
    """Compute the alignment groups and links for a full text using the two reference tokenizers."""
    byte_tokenizer, sp_tokenizer = libraries()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = a_encoding.ids
    b_ids = sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(sp_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    # A byte-level token has one character per byte.
    byte_to_token = [
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_encoding.tokens, b_bytes)
    ]
    links = sorted(set(zip(*byte_to_token, strict=True)))
    groups = []
    for (prev_i, prev_j), (i, j) in zip([(-1, -1), *links], links):
        groups += [([], [])] * (i > prev_i and j > prev_j)
        groups[-1][0].extend(a_ids[prev_i + 1 : i + 1])
        groups[-1][1].extend(b_ids[prev_j + 1 : j + 1])
    return groups, [(a_ids[i], b_ids[j]) for i, j in links]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def get_part_listings(text):
    (parts,) = load_aligner().align_in_parts(pa.array([text.encode()]))
    return [part.listings()[0].as_py() for part in parts]


def reference_alignment_stats(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(pair for _, _, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, groups, links in aligned:
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), format_groups(groups)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100_000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(n_keys):
    keys = (np.arange(n_keys) // 300 - 7 << 32) + 2 * (np.arange(n_keys) % 300)
    perfect_hash = build_perfect_hash(np.tile(keys, 2))
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert set(perfect_hash.slots(np.append(keys + 1, 1))) == {ABSENT}
    assert 8 * perfect_hash.words.nbytes <= 4 * n_keys + 128


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_segment_alignment_matches_full_text_alignment(texts):
    actual = load_aligner().align(pa.array(texts).cast(pa.binary())).listings()
    assert actual.to_pylist() == [
        format_groups(reference_alignment(text)[0]) for text in texts
    ]


@pytest.mark.parametrize("max_shard_pairs", [1_000_000, 250])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, max_shard_pairs):
    for name, value in {
        "FAN_IN": 2,
        "MAX_HELD_PAIRS": 100,
        "SEGMENTS_PER_STEP": 50,
    }.items():
        monkeypatch.setattr(alignment, name, value)
    texts = [" ".join(generate_words(seed, 30, vocabulary=200)) for seed in range(30)]
    texts += [
        "a marked▁space w1 w2",
        "<|endoftext|> <s>",
        "ends in a space ",
        " ",
        "long text " * 20_000,
    ]
    rows = list(enumerate([*texts, "z" * 20_000, *EDGE_CASE_TEXTS]))
    rows += [rows[0], (1, "a second text under one id"), (None, "no id")]
    docs = documents(spark, rows).repartition(5)
    counts = count_links(docs, max_shard_pairs=max_shard_pairs)
    assert (len(counts.shards) > 1) == (max_shard_pairs == 250)
    assert all(len(shard.value.counts) <= max_shard_pairs for shard in counts.shards)
    actual = counts.describe(docs).collect()
    columns = ("doc_id", *SIZES, *LOOKED_UP, "groups")
    assert_same_rows(
        [[row[name] for name in columns] for row in actual],
        reference_alignment_stats(rows),
    )
    assert_input_columns_preserved(actual)


def test_texts_aligned_in_parts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_aligner, "PART_BYTES", 12)
    alignable_fragments = [fragment for fragment in FRAGMENTS if fragment != "▁"] + [
        " "
    ] * 8
    texts = [
        "".join(random.Random(seed).choices(alignable_fragments, k=4 * seed))
        for seed in range(12)
    ]
    texts += [
        "one pair in each part " * 3,
        None,
        "short",
        "the last part has a▁mark",
        "a▁mark in the first part",
    ]
    texts += [
        "twelve bytes ",
        "twelve bytes  ",
        "no_space_to_cut_this_text_at",
        "a" * 30,
        " " * 30,
    ]
    assert max(len(get_part_listings(text or "")) for text in texts) > 4
    rows = list(enumerate(texts))
    actual = align_documents(documents(spark, rows)).select(
        "doc_id", *SIZES, *LOOKED_UP, "groups"
    )
    assert_same_rows(actual.collect(), reference_alignment_stats(rows))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=8).map(
        "".join
    )
)
def test_splitting_at_every_valid_boundary_preserves_tokens(text):
    text = text.replace("▁", "_")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_aligner, "PART_BYTES", 1)
        assert ";".join(get_part_listings(text)) == format_groups(
            reference_alignment(text)[0]
        )


@pytest.mark.parametrize(
    "text",
    [
        "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x5000), k=3_000))),
        "".join(random.Random(2).choices("これはながいぶんしょうです。", k=3_000)),
        base64.b64encode(random.Random(3).randbytes(6_750)).decode(),
        "line\n" * 1_800,
    ],
    ids=["chinese", "kana", "base64", "lines"],
)
def test_text_without_spaces_is_aligned_in_parts(monkeypatch, text):
    monkeypatch.setattr(token_aligner, "PART_BYTES", 1_000)
    listings = get_part_listings(text)
    assert len(listings) == 9 and ";".join(listings) == format_groups(
        reference_alignment(text)[0]
    )


def test_link_counts_apply_to_unseen_documents(spark):
    counts = count_links(documents(spark, ["world", "world world"]))
    stats = counts.describe(documents(spark, ["world unheard-of zebras", None]))
    text_row, null_row = stats.select(
        "n_best", "count_sum", parse_group_ids()
    ).collect()
    assert text_row == (
        1,
        2,
        reference_alignment("world unheard-of zebras")[0],
    ) and null_row == (0, 0, [])


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_corpus_without_tokens_has_zero_counts(spark, texts):
    actual = align_documents(documents(spark, texts)).select(
        *SIZES, *LOOKED_UP, "groups"
    )
    assert actual.collect() == [(0, 0, 0, 0, 0, 0, "")] * len(texts)


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="cannot be aligned"):
        load_aligner(tokenizer_path("word_bpe_49k.json"))


def test_alignment_report_matches_brute_force(spark, small_dir):
    rows = reference_alignment_stats(
        read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in rows
    ]
    assert_same_rows(token_alignment_report(spark, small_dir).collect(), expected)
