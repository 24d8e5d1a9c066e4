"""Score document quality with weak supervision: labeling rules vote or abstain, and a label model weights the votes.

Requiring every rule to pass would let the least reliable rule reject good text. Instead, a document is kept if it is
more likely good than bad, given all votes and each rule's reliability as estimated from the corpus.
"""

import string
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.label_model import LabelModel, fit_label_model, make_labeling_rule
from claimwright.llm.tasks import make_row_udf, text_bytes, with_struct_fields
from claimwright.sources.workspace import store

MIN_PROBABILITY = 0.5

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".!?"
WHITE_SPACE = b" \t\n\v\f\r"

# In most space-delimited languages, words this short are function words, which lists and tag clouds lack.
SHORT_WORD_BYTES = 3

SIGNAL_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_letters",
    "n_capitals",
    "n_sentence_marks",
)
SIGNALS_TYPE = pa.struct(dict.fromkeys(SIGNAL_NAMES, pa.int64()))


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signal columns used by the labeling rules. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by a trigram that occurs at least twice.
    ``n_letters`` counts ASCII letters and all non-ASCII characters, and ``n_capitals`` counts A-Z.
    """
    return with_struct_fields(
        docs, make_row_udf(_compute_signals, SIGNALS_TYPE)(text_bytes())
    )


def quality_rules() -> dict[str, Column]:
    """Return the default labeling rules over the ``with_signals`` columns. Each abstains between its thresholds."""
    n_words = F.col("n_words")
    mean_word_length = F.try_divide("word_chars", n_words)
    symbol_ratio = F.try_divide("n_symbols", n_words)
    letter_ratio = F.try_divide("n_letters", "word_chars")
    uppercase_ratio = F.try_divide("n_capitals", "n_letters")
    duplicate_line_ratio = F.try_divide("n_dup_lines", "n_lines")
    repeated_word_ratio = F.try_divide("n_repeat_words", n_words)
    short_word_ratio = F.try_divide("n_short_words", n_words)
    sentence_mark_ratio = F.try_divide("n_sentence_marks", n_words)
    # Vocabulary size grows roughly as this power of the length (Heaps' law), so long texts are not penalized.
    lexical_diversity = F.try_divide("n_distinct_words", F.pow(n_words, 0.8))
    return {
        "length": make_labeling_rule(bad=n_words < 20, good=n_words >= 50),
        "word_length": make_labeling_rule(
            bad=(n_words == 0) | ~mean_word_length.between(2.5, 12),
            good=mean_word_length.between(3, 10),
        ),
        "symbols": make_labeling_rule(bad=symbol_ratio > 0.1, good=symbol_ratio < 0.02),
        "letters": make_labeling_rule(
            bad=(n_words == 0) | (letter_ratio < 0.75), good=letter_ratio > 0.9
        ),
        "capitals": make_labeling_rule(
            bad=uppercase_ratio > 0.5, good=uppercase_ratio < 0.15
        ),
        "repeated_lines": make_labeling_rule(
            bad=duplicate_line_ratio > 0.3, good=duplicate_line_ratio < 0.1
        ),
        "repeated_words": make_labeling_rule(
            bad=repeated_word_ratio > 0.5, good=repeated_word_ratio < 0.25
        ),
        "variety": make_labeling_rule(
            bad=lexical_diversity < 0.6, good=lexical_diversity > 1
        ),
        "function_words": make_labeling_rule(
            bad=short_word_ratio < 0.03, good=short_word_ratio > 0.1
        ),
        "sentences": make_labeling_rule(
            bad=~sentence_mark_ratio.between(0.005, 0.5),
            good=sentence_mark_ratio.between(0.02, 0.25),
        ),
    }


def with_quality_prediction(
    signals: DataFrame, model: LabelModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``quality_probability`` and ``kept``, which is true if the probability is at least ``min_probability``."""
    scored = signals.withColumn("quality_probability", model.probability())
    return scored.withColumn("kept", F.col("quality_probability") >= min_probability)


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> tuple[DataFrame, LabelModel]:
    """Fit the label model on all documents; return each row's ``doc_id``, signals and prediction, and the model.

    Texts are read once and never shuffled. ``with_quality_prediction(with_signals(docs), model)`` gives the same
    predictions while retaining the text. Each row is treated as a document regardless of its id, so duplicate rows
    each contribute votes and get the same prediction. Null or empty text is voted bad. Empty input returns no rows and
    a model based only on its priors.
    """
    signals = store(with_signals(docs.select("doc_id", "text")).drop("text"))
    model = fit_label_model(signals, rules or quality_rules())
    return with_quality_prediction(signals, model, min_probability), model


def _compute_signals(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    word_counts = Counter(words)
    short_words = [word for word in word_counts if len(word) <= SHORT_WORD_BYTES]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    n_non_ascii = sum(byte_counts[0xC0:])

    def count_chars(characters: bytes) -> int:
        return sum(map(byte_counts.__getitem__, characters))

    return {
        "n_words": len(words),
        "word_chars": sum(byte_counts[:0x80]) - count_chars(WHITE_SPACE) + n_non_ascii,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words, word_counts),
        "n_lines": len(lines),
        "n_distinct_words": len(word_counts),
        "n_short_words": sum(
            word_counts[word] for word in short_words if word.decode().isalpha()
        ),
        "n_letters": count_chars(string.ascii_letters.encode()) + n_non_ascii,
        "n_capitals": count_chars(string.ascii_uppercase.encode()),
        "n_sentence_marks": count_chars(SENTENCE_MARKS),
    }


def _count_repeated_trigram_words(words: list[bytes], word_counts: Counter) -> int:
    if len(words) < 4:
        return 0
    word_to_id = dict(zip(word_counts, range(len(word_counts))))
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int64, len(words))
    bigram_ids = word_ids[:-2] * len(word_to_id) + word_ids[1:-1]
    third_word_ids = word_ids[2:]
    order = np.lexsort((third_word_ids, bigram_ids))
    is_duplicate = (np.diff(bigram_ids[order]) == 0) & (
        np.diff(third_word_ids[order]) == 0
    )
    repeat_starts = np.concatenate([order[:-1][is_duplicate], order[1:][is_duplicate]])
    is_covered = np.zeros(len(words), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return int(is_covered.sum())
