"""Streaming pre-tokenization: split text chunks into pieces (pre-tokens). BPE merges never cross piece boundaries."""

import re
import unicodedata

import regex

from claimwright.llm.bpe_tables import TextRules

# Maximum number of following characters that can affect a piece, as with the "ll" of a contraction.
PATTERN_LOOKAHEAD = 2

# Buffering this many characters of a long run lets the pattern resume mid-run and still find its end.
RUN_CONTEXT = 5

# NFC composition never crosses the boundary before one of these starter characters.
LAST_STARTER = regex.compile(r"(?rV1)[\p{ccc=0}&&\p{NFC_QC=Yes}]")

NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")


class PieceSplitter:
    """Splits a stream into special tokens and normalized pieces, buffering only what the next chunk could change.

    The buffer holds a few characters, or one character with all its combining marks.
    """

    def __init__(self, rules: TextRules):
        self._rules = rules
        special_tokens = sorted(rules.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._raw = ""
        self._normalized = ""

    def feed(self, chunk: str, ends_text: bool) -> tuple[list[str], str]:
        """Return the completed pieces and the prefix of any long unfinished one, which the next piece continues."""
        *segments, tail = self._special.split(self._raw + chunk)
        pieces = []
        for segment, special_token in zip(segments[::2], segments[1::2]):
            pieces += self._split(segment)[1]
            pieces.append(special_token)
        if ends_text:
            self._raw = ""
            return pieces + self._split(tail)[1], ""

        starter = LAST_STARTER.search(
            tail, 0, max(0, len(tail) - self._longest_special + 1)
        )
        split_at = starter.start() if starter else 0
        self._raw = tail[split_at:]
        text, tail_pieces = self._split(tail[:split_at])
        pending_start = len(text)
        stable_limit = len(text) - PATTERN_LOOKAHEAD
        while (
            tail_pieces
            and (start := text.rfind(tail_pieces[-1], 0, pending_start))
            + len(tail_pieces[-1])
            >= stable_limit
        ):
            tail_pieces.pop()
            pending_start = start
        resume_at = max(pending_start, len(text) - RUN_CONTEXT)
        self._normalized = text[resume_at:]
        return pieces + tail_pieces, text[pending_start:resume_at]

    def _split(self, segment: str) -> tuple[str, list[str]]:
        """Normalize ``segment``, prepend the buffered text, and return the combined text and its pieces."""
        rules, buffered, self._normalized = self._rules, self._normalized, ""
        if _can_use_fast_path(buffered + segment):
            text = buffered + (segment.lower() if rules.normalizer else segment)
            return text, rules.pattern.findall(text)
        text = buffered + (
            rules.normalizer.normalize_str(segment) if rules.normalizer else segment
        )
        return text, [
            text[start:end]
            for _, (start, end) in rules.pre_tokenizer.pre_tokenize_str(text)
        ]


def _can_use_fast_path(text: str) -> bool:
    """Check whether Python's faster string functions are guaranteed to match the tokenizer's output for ``text``.

    Results may differ for text that needs NFC composition, capital sigma, letters and numbers above U+FFFF, and
    characters newer than Python's Unicode database.
    """
    non_latin_chars = set(NON_LATIN_PATTERN.findall(text))
    for character in non_latin_chars:
        category = unicodedata.category(character)
        if (
            character == "Σ"
            or category == "Cn"
            or (character > "\uffff" and category[0] in "LN")
        ):
            return False
    return not non_latin_chars or unicodedata.is_normalized("NFC", text)
