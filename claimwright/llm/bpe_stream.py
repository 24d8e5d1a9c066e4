"""Streaming BPE transducers whose memory use is independent of text length and word length."""

import codecs
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from claimwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    unpack,
)
from claimwright.llm.bpe_pieces import PieceSplitter
from claimwright.llm.bpe_tables import BpeTables, MergeList

BUFFER_CHARS = 8 * 1024**2
MIN_WINDOW_BYTES = 4_096

# Number of pieces processed together, chosen so that their arrays fit in the CPU cache.
LANES = 8_192

NO_TOKEN = -1
NO_MERGE = 2**32 - 1


class MergeTransducer:
    """Slides a window over the bytes of each piece and emits the tokens that later input cannot change.

    A token is stable once its piece has ended, or once the merge list's lookahead has been read past it. Processing
    is vectorized with NumPy across the windows of many pieces.
    """

    def __init__(self, merge_list: MergeList, min_window: int = MIN_WINDOW_BYTES):
        self._list = merge_list
        self._window = max(
            min_window, 2 * (merge_list.lookahead + merge_list.longest_token)
        )
        self._pairs = pd.Index(
            _pair_keys(merge_list.merges[:, 0], merge_list.merges[:, 1])
        )
        self._merged = merge_list.merges[:, 2].copy()

    def run(
        self, data: np.ndarray, offsets: np.ndarray, last_is_open: bool
    ) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Encode concatenated pieces. Return stable ids, their offsets, and bytes to re-feed for an open last piece."""
        # Each window is followed by a separator, so reserve a slot for one after the last piece.
        data = np.pad(data, (0, 1))
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        token_at = np.full(len(data), NO_TOKEN, np.int32)
        for batch_start in range(0, len(ends), LANES):
            lanes = np.arange(batch_start, min(batch_start + LANES, len(ends)))
            while len(lanes):
                stops = np.minimum(cursors[lanes] + self._window, ends[lanes])
                ends_piece = (stops == ends[lanes]) & (lanes < len(ends) - last_is_open)
                self._merge(data, cursors[lanes], stops, ends_piece, token_at)
                for lane, stop in zip(lanes[~ends_piece], stops[~ends_piece]):
                    stable_limit = max(cursors[lane], stop - self._list.lookahead)
                    cursors[lane] += np.flatnonzero(
                        token_at[cursors[lane] : stable_limit + 1] != NO_TOKEN
                    )[-1]
                    token_at[cursors[lane] : stop] = NO_TOKEN
                lanes = lanes[stops < ends[lanes]]
        is_token_start = token_at != NO_TOKEN
        unstable = data[cursors[-1] : -1].tobytes() if last_is_open else b""
        return (
            token_at[is_token_start],
            lengths_to_offsets(is_token_start)[offsets],
            unstable,
        )

    def _merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        ends_piece: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Apply each window's lowest-ranked merge until none remain, recording each token at its first byte."""
        sizes = stops - starts + 1
        positions = concat_ranges(starts, sizes)
        separators = np.cumsum(sizes) - 1
        ids = self._list.byte_ids[data[positions]]
        ids[separators[ends_piece] - 1] = self._list.last_byte_ids[
            data[stops[ends_piece] - 1]
        ]
        ids[separators] = NO_TOKEN
        token_at[positions[ids != NO_TOKEN]] = ids[ids != NO_TOKEN]
        ranks = self._ranks(ids, np.roll(ids, -1))
        while (
            is_active := (
                min_ranks := np.minimum.reduceat(ranks, separators + 1 - sizes)
            )
            != NO_MERGE
        ).any():
            keep_mask = is_active.repeat(sizes)
            merge_idx = _drop_overlapping_merges(
                ((ranks == min_ranks.repeat(sizes)) & keep_mask).nonzero()[0]
            )
            token_at[positions[merge_idx]] = ids[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            token_at[positions[merge_idx + 1]] = NO_TOKEN
            keep_mask[merge_idx + 1] = False
            keep_idx = keep_mask.nonzero()[0]
            ids = ids[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            merge_idx = keep_idx.searchsorted(merge_idx)
            changed_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed_idx] = self._ranks(ids[changed_idx], ids[changed_idx + 1])
            separators = (ids == NO_TOKEN).nonzero()[0]
            sizes = separators - np.concatenate([[-1], separators[:-1]])

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left_ids, right_ids)).astype(
            np.uint32
        )


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.int64) << 32) + right_ids


def _drop_overlapping_merges(merge_idx: np.ndarray) -> np.ndarray:
    """Keep every other merge, starting from the left, in a run of repeated tokens such as "aaaa"."""
    ordinals = np.arange(len(merge_idx))
    run_starts = find_run_starts(merge_idx - ordinals)
    if len(run_starts) == len(merge_idx):
        return merge_idx
    return merge_idx[
        (ordinals - run_starts.repeat(np.diff(run_starts, append=len(merge_idx)))) % 2
        == 0
    ]


class StreamEncoder:
    """Encodes a stream of arbitrarily chunked texts, producing the same ids as encoding each text in full."""

    def __init__(self, tables: BpeTables):
        self._special_ids = tables.text_rules.special_ids
        self._splitter = PieceSplitter(tables.text_rules)
        self._transducer = MergeTransducer(tables.merge_list)
        self._unstable = b""

    def feed(
        self, chunks: Sequence[str], last_is_open: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the newly stable token ids and the token count for each chunk.

        Each chunk ends a text, except that with ``last_is_open`` the last text continues in the next call's first
        chunk. Pieces are deduplicated within a call, so each distinct piece is encoded once.
        """
        n_special, open_piece = len(self._special_ids), ""
        pieces_by_chunk = [pa.array(list(self._special_ids), pa.binary())]
        for position, chunk in enumerate(chunks, 1):
            pieces, open_piece = self._splitter.feed(
                chunk, ends_text=position < len(chunks) or not last_is_open
            )
            if pieces:
                pieces[0], self._unstable = self._unstable + pieces[0].encode(), b""
            pieces_by_chunk.append(pa.array(pieces, pa.binary()))
        # Dictionary indices are assigned in order of first appearance, so the special tokens come first.
        dict_array = pa.concat_arrays(pieces_by_chunk).dictionary_encode()
        piece_idx = dict_array.indices.to_numpy()[n_special:]
        unique_pieces = [dict_array.dictionary[n_special:]]
        chunk_offsets = lengths_to_offsets(list(map(len, pieces_by_chunk[1:])))
        if open_piece:
            unique_pieces.append(pa.array([self._unstable + open_piece.encode()]))
            piece_idx = np.append(piece_idx, len(dict_array.dictionary))
            chunk_offsets[-1] += 1

        ids, offsets, unstable = self._transducer.run(
            *unpack(pa.chunked_array(unique_pieces), np.uint8), bool(open_piece)
        )
        if open_piece:
            self._unstable = unstable
        ids = np.concatenate(
            [np.array(list(self._special_ids.values()), np.int32), ids]
        )
        offsets = np.concatenate([np.arange(n_special), offsets + n_special])
        lengths = np.diff(offsets)[piece_idx]
        return ids[concat_ranges(offsets[piece_idx], lengths)], np.diff(
            lengths_to_offsets(lengths)[chunk_offsets]
        )

    def encode(
        self, texts: Sequence[str], buffer_chars: int = BUFFER_CHARS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete texts ``buffer_chars`` characters at a time, returning the concatenated ids and offsets."""
        parts = []
        lengths = np.zeros(len(texts), np.int64)
        for first_idx, chunks, last_is_open in _iter_buffers(texts, buffer_chars):
            ids, counts = self.feed(chunks, last_is_open)
            parts.append(ids)
            lengths[first_idx : first_idx + len(chunks)] += counts
        return np.concatenate(parts), lengths_to_offsets(lengths)


def _iter_buffers(
    texts: Sequence[str], buffer_chars: int
) -> Iterator[tuple[int, list[str], bool]]:
    """Yield (first text index, chunks, whether the last text continues) per buffer of ``buffer_chars`` characters."""
    first_idx = 0
    chunks = []
    free_space = buffer_chars
    for text_idx, text in enumerate(texts):
        position = 0
        while len(text) - position > free_space:
            yield first_idx, [*chunks, text[position : position + free_space]], True
            first_idx, chunks, free_space, position = (
                text_idx,
                [],
                buffer_chars,
                position + free_space,
            )
        chunks.append(text[position:])
        free_space -= len(text) - position
    yield first_idx, chunks, False


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering at most three bytes of an incomplete UTF-8 character.

    Invalid byte sequences are replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, tables: BpeTables):
        prefixed_tokens = [
            tables.separator + token_bytes for token_bytes in tables.spellings
        ]
        self._bytes = np.frombuffer(b"".join(prefixed_tokens), np.uint8)
        self._lengths = np.array(list(map(len, prefixed_tokens)))
        self._starts = lengths_to_offsets(self._lengths)
        self._separator = tables.separator
        self._in_text = False
        self._unfinished = b""

    def feed(self, ids: np.ndarray, ends_text: bool) -> str:
        """Decode ``ids`` and return the characters they complete."""
        ids = ids[(ids >= 0) & (ids < len(self._lengths))]
        data = self._bytes[
            concat_ranges(self._starts[ids], self._lengths[ids])
        ].tobytes()
        data = self._unfinished + (
            data if self._in_text else data.removeprefix(self._separator)
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", ends_text)
        self._unfinished = data[n_consumed:]
        self._in_text = not ends_text and (self._in_text or len(ids) > 0)
        return text
