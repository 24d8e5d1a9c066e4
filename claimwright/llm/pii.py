"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors where PII may occur: at-signs, plus signs, digits, URL schemes, IBAN
country codes, and cue words such as "password", "tel" or "Bearer". From each anchor a small parser expands to the
value's boundaries and validates it. Text without anchors needs only that pass, and runtime is linear in text length.

Spans are code point offsets with an exclusive end. Spans of the same kind never overlap: the leftmost candidate
consumes its characters, even if it then fails validation. Spans of different kinds may overlap.

Rows are processed independently, regardless of id. Null or empty text has no spans. Empty input returns an empty result.
"""

from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwright.llm.pii_parsers import DETECTORS
from claimwright.llm.tasks import make_row_udf, sanitized_text

PII_KINDS = tuple(detector.kind for detector in DETECTORS)

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` sorted by start and then in ``PII_KINDS`` order."""
    return docs.withColumn(
        "spans",
        make_row_udf(partial(find_spans, build_anchor_automaton()), SPANS_TYPE)(
            sanitized_text()
        ),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``. Overlapping spans merge under the first tag."""
    return docs.withColumn(
        "text",
        make_row_udf(partial(_redact, build_anchor_automaton()), pa.string())(
            sanitized_text()
        ),
    )


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of the detectors it triggers."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for detector in DETECTORS for anchor in detector.anchors}:
        detector_indices = [
            index
            for index, detector in enumerate(DETECTORS)
            if anchor in detector.anchors
        ]
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return automaton


def find_spans(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    # Lowercase only ASCII letters to preserve character offsets. No parser depends on the original case.
    text = text.encode().lower().decode()
    matches, consumed = [], [0] * len(DETECTORS)
    for last_pos, (length, detector_indices) in automaton.iter(text):
        for index in detector_indices:
            if last_pos + 1 - length >= consumed[index]:
                start, end, is_valid = DETECTORS[index].parse(
                    text, last_pos + 1 - length, last_pos + 1, consumed[index]
                )
                consumed[index] = end
                if is_valid:
                    matches.append((start, index, end))
    return [(PII_KINDS[index], start, end) for start, index, end in sorted(matches)]


def _redact(automaton: ahocorasick.Automaton, text: str) -> str:
    parts, position = [], 0
    for kind, start, end in find_spans(automaton, text):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join([*parts, text[position:]])
