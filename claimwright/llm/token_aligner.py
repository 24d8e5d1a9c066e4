"""Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) by byte offset.

In both tokenizers, a token never spans a visible character and a following space. A's tokens also never span a visible
character and a newline, or a letter and sentence punctuation; for B, this is checked against its vocabulary. Texts are
split into segments at these boundaries, and each distinct segment in a batch is tokenized and aligned once.

Long texts are aligned in chunks. A chunk may also end between two visible characters whose bytes are not adjacent in
any token of either vocabulary, so text without spaces, such as Chinese or an encoded file, can be chunked too.
"""

import os
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from claimwright.llm.arrays import distinct, lengths_to_offsets, pack, unpack
from claimwright.llm.bpe_stream import StreamEncoder
from claimwright.llm.bpe_tables import BpeTables, load_tables

DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_TOKENIZER = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

SENTENCE_MARKS = b".,;:!?"

# B prepends a space to every text. Prefixing this sentinel, which is in none of its pieces, keeps that space out of
# the segment's own tokens.
SHIELD = b"\0"

SEGMENTS_PER_CALL = 16_384
BUFFER_CHARS = 1024**2

# Alignment needs about 20x the input size in memory, so longer texts are processed in chunks.
PART_BYTES = 2 * 1024**2


class TokenOverlaps(NamedTuple):
    """Overlapping pairs of A and B tokens in text order, with flags for whether each token starts at the overlap."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    starts_a: np.ndarray
    starts_b: np.ndarray


class Alignment(NamedTuple):
    """A batch of texts as dictionary-encoded ``segments``, with the concatenated ``links`` of the distinct segments."""

    segments: np.ndarray
    text_offsets: np.ndarray
    links: TokenOverlaps
    link_offsets: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value for each token overlap in ``links``."""
        per_segment = np.diff(lengths_to_offsets(values)[self.link_offsets])
        return np.diff(
            lengths_to_offsets(per_segment[self.segments])[self.text_offsets]
        )

    def listings(self) -> pa.Array:
        """Format each text's aligned token groups as a string, e.g. ``a1,a2|b1;a3|b2,b3``."""
        a_ids, b_ids, starts_a, starts_b = self.links
        starts_group = starts_a & starts_b
        groups = np.cumsum(starts_group)
        order = np.argsort(
            np.concatenate([groups[starts_a], groups[starts_b]]), kind="stable"
        )
        ids = np.concatenate([a_ids[starts_a], b_ids[starts_b]])[order]
        seps = np.concatenate([starts_group[starts_a], 2 * starts_group[starts_b]])[
            order
        ]
        tokens = pc.binary_join_element_wise(
            pa.array([",", ";", "|"]).take(seps), pa.array(ids).cast(pa.string()), ""
        )
        by_segment = _concat_by_offsets(
            tokens, lengths_to_offsets(1 + starts_group)[self.link_offsets]
        )
        by_text = _concat_by_offsets(by_segment.take(self.segments), self.text_offsets)
        return pc.binary_replace_slice(by_text, 0, 1, b"").view(pa.string())


@dataclass(frozen=True)
class TokenAligner:
    """Holds both tokenizers, their per-token byte data, and byte-pair lookups for segment and chunk boundaries."""

    byte_tables: BpeTables
    piece_model: bytes
    a_lengths: np.ndarray
    b_spellings: pa.Array
    is_border: np.ndarray
    may_part: np.ndarray

    def align_in_parts(self, texts: pa.Array) -> Iterator[Iterable[Alignment]]:
        """Yield groups of alignments in order: one alignment per run of short texts, or per chunk of a long text."""
        data, offsets = unpack(texts, np.uint8)
        long_indices = np.flatnonzero(np.diff(offsets) > PART_BYTES)
        for start, end in pairwise(
            distinct(np.concatenate([[0, len(texts)], long_indices, long_indices + 1]))
        ):
            if start in long_indices:
                yield self._align_long(data[offsets[start] : offsets[end]])
            else:
                yield [self.align(texts[start:end])]

    def align(self, texts: pa.Array, add_space: bool = True) -> Alignment:
        """Align binary texts. Texts that are empty or do not round-trip exactly through B get no segments."""
        all_segments, text_offsets = _split_segments(texts, self.is_border, add_space)
        dict_encoded = all_segments.dictionary_encode()
        segments = dict_encoded.indices.to_numpy()
        unique = dict_encoded.dictionary
        pieces = self._encode_b(unique)
        decoded = _concat_by_offsets(
            self.b_spellings.take(pieces.flatten()),
            lengths_to_offsets(pieces.value_lengths().to_numpy()),
        )
        is_exact = pc.equal(decoded, unique).to_numpy(zero_copy_only=False)
        data, bounds = unpack(unique.filter(is_exact), np.uint8)
        a_ids = self._encode_a(data, bounds)
        b_ids = pieces.filter(is_exact).flatten().to_numpy()

        starts = np.zeros((2, len(data)), bool)
        starts[0, lengths_to_offsets(self.a_lengths[a_ids])[:-1]] = True
        starts[
            1,
            lengths_to_offsets(pc.binary_length(self.b_spellings).to_numpy()[b_ids])[
                :-1
            ],
        ] = True
        token_offsets = np.flatnonzero(starts[0] | starts[1])
        starts_a, starts_b = starts.take(token_offsets, axis=1)
        links = TokenOverlaps(
            a_ids[np.cumsum(starts_a) - 1],
            b_ids[np.cumsum(starts_b) - 1],
            starts_a,
            starts_b,
        )

        is_valid = (
            np.diff(lengths_to_offsets(~is_exact[segments])[text_offsets]) == 0
        ).repeat(np.diff(text_offsets))
        link_offsets = token_offsets.searchsorted(bounds)[lengths_to_offsets(is_exact)]
        return Alignment(
            segments[is_valid],
            lengths_to_offsets(is_valid)[text_offsets],
            links,
            link_offsets,
        )

    def _align_long(self, text: np.ndarray) -> Iterator[Alignment]:
        chunk_starts = [0]
        # B emits no token for a single space, so never put the last byte in its own chunk.
        for start in range(PART_BYTES, len(text) - 1, PART_BYTES):
            window = text[:-1][start - 1 : start + PART_BYTES]
            candidates = start + np.flatnonzero(self.may_part[window[:-1], window[1:]])
            chunk_starts.extend(
                islice(filter(partial(_is_whitespace_safe_split, text), candidates), 1)
            )
        for start, end in pairwise([*chunk_starts, len(text)]):
            yield self.align(
                pack(text[start:end], np.array([0, end - start])), add_space=not start
            )

    def _encode_a(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode the segments as continuous text, splitting only at bounds after whitespace or before punctuation."""
        inner = bounds[1:-1]
        breaks = [
            0,
            *inner[
                ~_follows_non_whitespace(data, inner) | (data[inner] > ord(" "))
            ].tolist(),
            len(data),
        ]
        spans = [data[start:end].tobytes().decode() for start, end in pairwise(breaks)]
        return StreamEncoder(self.byte_tables).encode(spans, BUFFER_CHARS)[0]

    def _encode_b(self, segments: pa.Array) -> pa.ListArray:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        ids_type = pa.list_(pa.int32())
        has_leading_space = pc.starts_with(segments, " ")
        encoded = [pa.array([], ids_type)]
        stripped, prefixed = (
            pc.binary_replace_slice(segments, 0, *edit)
            for edit in [(1, b""), (0, SHIELD)]
        )
        texts = pc.if_else(has_leading_space, stripped, prefixed).cast(pa.string())
        for start in range(0, len(texts), SEGMENTS_PER_CALL):
            batch = (
                texts.slice(start, SEGMENTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded.append(pa.array(model.encode(batch, num_threads=1), ids_type))
        pieces = pa.concat_arrays(encoded)
        return pc.if_else(
            has_leading_space,
            pieces,
            pc.list_slice(pieces, len(model.encode(SHIELD.decode()))),
        )


def load_aligner(
    byte_tokenizer_path: str | None = None, piece_model_path: str | None = None
) -> TokenAligner:
    """Load an aligner from a ``tokenizer.json`` and a SentencePiece model, by default from ``$TOKENIZER_DIR``."""
    return _load_aligner(
        byte_tokenizer_path
        or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_BYTE_TOKENIZER}",
        piece_model_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_PIECE_TOKENIZER}",
    )


@cache
def _load_aligner(byte_tokenizer_path: str, piece_model_path: str) -> TokenAligner:
    tables = load_tables(byte_tokenizer_path)
    if tables.text_rules.normalizer or not tables.text_rules.pattern.fullmatch(" "):
        raise ValueError(
            f"{byte_tokenizer_path} changes text or drops white space, so its tokens cannot be aligned"
        )
    proto = Path(piece_model_path).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    b_vocab = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            model.id_to_piece(list(range(model.vocab_size())))
        )
    ]
    if any(map(re.compile(b"[^ ] ").search, b_vocab)):
        raise ValueError(f"{piece_model_path} has pieces that span several words")
    encoder_tables = replace(
        tables, text_rules=replace(tables.text_rules, special_ids={}), spellings=[]
    )
    a_lengths = np.array(list(map(len, tables.spellings)), np.int16)
    preserves_sentinel = (
        b"".join(b_vocab[token_id] for token_id in model.encode(SHIELD.decode()))
        == b" " + SHIELD
    )
    is_boundary, can_split = (
        _build_boundary_tables(tables.spellings, b_vocab) & preserves_sentinel
    )
    can_split[ord("!") :, ord(" ")] = True
    return TokenAligner(
        encoder_tables, proto, a_lengths, pa.array(b_vocab), is_boundary, can_split
    )


def _build_boundary_tables(a_vocab: list[bytes], b_vocab: list[bytes]) -> np.ndarray:
    """Build two lookup tables of byte pairs that no token spans: segment boundaries and allowed chunk boundaries."""
    adjacent_in_a, adjacent_in_b = map(_adjacent_byte_pairs, (a_vocab, b_vocab))
    ends_word, can_split = np.zeros((2, 256, 256), bool)
    ends_word[ord("!") : ord("~") + 1, ord("\n")] = True
    ends_word[np.ix_(list(string.ascii_letters.encode()), list(SENTENCE_MARKS))] = True
    can_split[ord("!") :, ord("!") :] = ~adjacent_in_a[ord("!") :, ord("!") :]
    # A chunk cannot start mid-character, or at an apostrophe, which A tokenizes based on the preceding text.
    can_split[:, 0x80:0xC0] = can_split[:, ord("'")] = False
    return (
        np.stack([ends_word, ends_word | can_split])
        & ~adjacent_in_b
        & ~adjacent_in_b[SHIELD[0]].any()
    )


def _adjacent_byte_pairs(spellings: list[bytes]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are adjacent in any token."""
    is_adjacent = np.zeros((256, 256), bool)
    for pair in {pair for token_bytes in spellings for pair in pairwise(token_bytes)}:
        is_adjacent[pair] = True
    return is_adjacent


def _is_whitespace_safe_split(text: np.ndarray, place: int) -> bool:
    """Return whether offset ``place`` follows a printable character and precedes a printable character or newline."""
    sides = text[max(0, place - 4) : place], text[place : place + 4]
    before, after = (side.tobytes().decode(errors="ignore") for side in sides)
    return before[-1].isprintable() and (after[0].isprintable() or after[0] == "\n")


def _split_segments(
    texts: pa.Array, is_boundary: np.ndarray, add_space: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return all segments and each text's offset into them, optionally prepending a space to non-empty texts."""
    data, offsets = unpack(texts, np.uint8)
    needs_space = (np.diff(offsets) > 0) & add_space
    data = np.insert(data, offsets[:-1][needs_space], ord(" "))
    offsets = offsets + lengths_to_offsets(needs_space)
    spaces = np.flatnonzero(data == ord(" "))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_boundary.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_split[spaces] = _follows_non_whitespace(data, spaces)
    # B emits no token for a single space, so keep a trailing space with the last word.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return pack(data, split_offsets), split_offsets.searchsorted(offsets)


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag offsets that definitely follow non-whitespace. Multibyte UTF-8 whitespace starts with C2 or E1 to E3."""
    prev1, prev2, prev3 = (data.take(offsets - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))


def _concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive offsets into one binary value."""
    data, bounds = unpack(strings, np.uint8)
    return pack(data, bounds[offsets])
