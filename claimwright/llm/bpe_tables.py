"""Load a byte-level BPE tokenizer file into lookup tables for the streaming encoder and decoder."""

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import tokenizers

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The two supported pre-tokenization patterns: one drops whitespace, the other keeps it before the next word.
# L, N and S are placeholders for letters, numbers and whitespace.
WORD_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
SPACED_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZER_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
SPACED_PRE_TOKENIZER_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]


@dataclass(frozen=True)
class MergeList:
    """BPE merge rules, one (left, right, merged) id row per rank. The last byte of a piece may use a different id."""

    merges: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    lookahead: int
    longest_token: int


@dataclass(frozen=True)
class TextRules:
    """Normalization and pre-tokenization rules. ``normalizer``, if set, applies NFC and lowercasing."""

    special_ids: dict[str, int]
    pattern: re.Pattern
    normalizer: tokenizers.normalizers.Normalizer | None
    pre_tokenizer: tokenizers.pre_tokenizers.PreTokenizer


@dataclass(frozen=True)
class BpeTables:
    """Tokenizer lookup tables. ``spellings`` holds each id's decoded bytes, and ``separator`` joins decoded tokens."""

    text_rules: TextRules
    merge_list: MergeList
    spellings: list[bytes]
    separator: bytes


def load_tables(path: str | None = None) -> BpeTables:
    """Load tables from a ``tokenizer.json`` file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return _parse_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )


def merge_list(
    merges: list[tuple[int, int, int]], byte_ids: list[int], last_byte_ids: list[int]
) -> MergeList:
    """Validate the merge rules and compute a lookahead sufficient for streaming.

    Unread bytes can change the preceding token only through a merge (u, v) whose right part starts with them. That
    change propagates left by the length of u, and continues only through a later merge whose right part is u or was
    built by extending u to the right. The longest such chain bounds how far back future input can change tokens (cf.
    Berglund and van der Merwe, 2023). One byte is added because the last byte read may or may not end its piece.
    """
    lengths = dict.fromkeys([*byte_ids, *last_byte_ids], 1)
    left_parts = {}
    for left, right, merged in merges:
        if left not in lengths or right not in lengths or merged in lengths:
            raise ValueError(
                "each token must be made by one merge, which comes before all that use it"
            )
        lengths[merged], left_parts[merged] = lengths[left] + lengths[right], left

    lookahead_by_token = dict.fromkeys(lengths, 0)
    for left, right, _ in reversed(merges):
        lookahead = lengths[left] + lookahead_by_token[left]
        while right is not None:
            lookahead_by_token[right] = max(lookahead_by_token[right], lookahead)
            right = left_parts.get(right)
    return MergeList(
        np.array(merges, np.int32).reshape(-1, 3),
        np.array(byte_ids, np.int32),
        np.array(last_byte_ids, np.int32),
        lookahead=max(lookahead_by_token.values()) + 1,
        longest_token=max(lengths.values()),
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _unicode_category_ranges(major_category: str) -> str:
    """Return character class ranges for a major Unicode category, up to U+FFFF, where ``re`` uses table lookups."""
    runs = groupby(
        map(chr, range(0x10000)), lambda character: unicodedata.category(character)[0]
    )
    matching_runs = [list(run) for category, run in runs if category == major_category]
    return "".join(f"{run[0]}-{run[-1]}" for run in matching_runs)


@cache
def _parse_tokenizer(description: str) -> BpeTables:
    config = json.loads(description)
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(f"the model must be BPE without any of {unsupported_options}")
    text_rules = _build_text_rules(config, tokenizers.Tokenizer.from_str(description))

    vocab = model["vocab"]
    alphabet = _bytes_to_unicode()
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = merge_list(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        [vocab[character] for character in alphabet],
        [vocab[character + suffix] for character in alphabet],
    )

    tokens = {
        token_id: token for token, token_id in (vocab | text_rules.special_ids).items()
    }
    tokens = [tokens[token_id] for token_id in range(len(tokens))]
    if config["decoder"] is None:
        # With no decoder configured, decoding joins the raw token strings with spaces.
        return BpeTables(text_rules, merges, [token.encode() for token in tokens], b" ")
    if config["decoder"]["type"] != "ByteLevel":
        raise ValueError("the decoder must be ByteLevel or absent")
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    token_bytes = [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in tokens
    ]
    return BpeTables(text_rules, merges, token_bytes, b"")


def _build_text_rules(config: dict, tokenizer: tokenizers.Tokenizer) -> TextRules:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        raw_steps = component.get(key, [component]) if component else []
        return [
            {name: value for name, value in step.items() if name != "trim_offsets"}
            for step in raw_steps
        ]

    steps = get_steps(config["normalizer"], "normalizers") + get_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    if steps not in (
        NORMALIZER_STEPS + WORD_PRE_TOKENIZER_STEPS,
        WORD_PRE_TOKENIZER_STEPS,
        SPACED_PRE_TOKENIZER_STEPS,
    ):
        raise ValueError(f"these steps are not known to be safe on a stream: {steps}")
    template = SPACED_PATTERN if steps == SPACED_PRE_TOKENIZER_STEPS else WORD_PATTERN
    pattern = re.compile(
        template.format(
            L=_unicode_category_ranges("L"),
            N=_unicode_category_ranges("N"),
            S=_unicode_category_ranges("Z") + r"\t-\r\x85",
        )
    )
    for token in config["added_tokens"]:
        if (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or pattern.fullmatch(token["content"])
        ):
            raise ValueError(
                f"the added token {token['content']!r} must match literally and be no ordinary piece"
            )
        if token["normalized"] and tokenizer.normalizer:
            raise ValueError(
                f"the added token {token['content']!r} must match before normalization"
            )
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    return TextRules(
        special_ids, pattern, tokenizer.normalizer, tokenizer.pre_tokenizer
    )
