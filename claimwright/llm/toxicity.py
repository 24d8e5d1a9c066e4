"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes (Wang and Manning, 2012).

A feature is the presence of a hashed n-gram anywhere in the lower-cased text, so one insult counts as much in a book
as in a line. Its value is the n-gram's log-count ratio between toxic and other texts. Only n-grams whose ratio is
unlikely to be chance are kept; the thousands of others in a long text would drown them out.

There is one fit for every size of training set, on the cluster and to convergence. Texts are hashed in overlapping
chunks, so the working memory does not grow with their length.
"""

import codecs
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import distinct, unpack
from claimwright.llm.fingerprints import MULTIPLIER
from claimwright.llm.sparse_logistic import fit_logistic, sigmoid
from claimwright.llm.tasks import (
    hash_sample,
    limit_arrow_batch_size,
    make_batch_udf,
    text_bytes,
)
from claimwright.sources.workspace import store

NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 22

MAX_TRAINING_ROWS = 50_000

CHUNK_BYTES = 65_536

# The G statistic that chance exceeds once in a thousand times.
MIN_EVIDENCE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds are the intercept plus the weight of each hashed n-gram that a text holds."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 from a score of 0.5.

        Each row is scored by its whole text alone, so repeated rows get equal scores. A missing or empty text gets the
        score of the intercept. An empty table stays empty.
        """
        scored = docs.withColumn("score", self._score())
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The rows that score below the threshold, unchanged."""
        return docs.filter(self._score() < threshold)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """The scores of one Arrow array of texts, as a task computes them."""
        sums = [
            self.weights[positions - 1].sum()
            for positions in _iter_ngram_indices(self.ngrams, texts)
        ]
        return pa.array(sigmoid(self.intercept + np.array(sums)))

    def _score(self) -> Column:
        return make_batch_udf(self.score_batch, pa.float64())(text_bytes())


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Learn from the documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    Equal texts count once, as toxic if at least half of their labelled rows are. At most ``max_training_rows``
    distinct texts are used, chosen by a hash of the text, and every n-gram that passes the evidence test gets a weight.
    Labels without an id, a value or a document are ignored. An id with several labels is toxic if any says so, and one
    with several texts labels them all. Without labels or documents, every score is just below 0.5, so nothing is
    rejected. A fit that does not converge is an error.
    """
    sample = _sample_training_texts(docs, labels, max_training_rows)
    ngrams, ratios = _log_count_ratios(sample)
    if sample.isEmpty():
        return ToxicityModel(ngrams, ratios, -1e-6)
    features = make_batch_udf(partial(_pack_ngram_indices, ngrams), pa.binary())(
        "text"
    ).alias("features")
    intercept, coefficients = fit_logistic(
        sample.select(F.col("toxic").alias("label"), features), ratios
    )
    return ToxicityModel(ngrams, coefficients * ratios, intercept)


def hash_ngrams(text: bytes | memoryview) -> Iterator[np.ndarray]:
    """The hashes of all character n-grams of a UTF-8 text, chunk by chunk. Those in an overlap come twice.

    The text is lower-cased, and has a space at each end and for each line break.
    """
    position, overlap = 0, " "
    while position < len(text):
        stop = position + CHUNK_BYTES
        chunk, n_bytes = codecs.utf_8_decode(
            text[position:stop], "replace", stop >= len(text)
        )
        position += n_bytes
        # The final sigma is the only lower-case form that depends on its neighbours, and thus on where a chunk ends.
        chunk = (
            overlap
            + chunk.lower().replace("ς", "σ").replace("\n", " ")
            + " " * (position == len(text))
        )
        overlap = chunk[1 - max(NGRAM_LENGTHS) :]
        characters = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = characters * np.uint64(MULTIPLIER)
        found = []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] + characters[length - 1 :]) * np.uint64(MULTIPLIER)
            if length in NGRAM_LENGTHS:
                found.append(hashes)
        yield (np.concatenate(found) >> (64 - HASH_BITS)).view(np.int64)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Up to ``max_rows`` distinct labelled texts. Copies are found by digest, so only the chosen texts are shuffled."""
    toxic = F.col("toxic").cast("int")
    marked = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    copies = (
        texts.select("doc_id", digest.alias("digest"))
        .join(marked, "doc_id")
        .groupBy("digest")
    )
    unique = store(
        copies.agg(
            F.min("doc_id").alias("doc_id"),
            (F.avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
    )
    chosen = hash_sample(unique, "digest", unique.count(), max_rows)
    found = texts.withColumn("digest", digest).join(
        F.broadcast(chosen), ["doc_id", "digest"]
    )
    return store(found.select("digest", "toxic", "text").distinct())


def _log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that pass the evidence test, and for each the log of its share in toxic over other texts."""
    limit_arrow_batch_size(sample.sparkSession)
    counts = sample.select("toxic", "text").mapInArrow(
        _count_ngrams, "ngram long, clean long, toxic long"
    )
    counts = store(
        counts.groupBy("ngram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    all_clean, all_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (all_clean and all_toxic):
        return np.empty(0, np.int64), np.empty(0)
    clean = F.col("clean")
    toxic = F.col("toxic")
    share = all_toxic / (all_clean + all_toxic)

    def surprise(count: Column, expected_share: float) -> Column:
        return count * F.log(
            F.greatest(count, F.lit(1)) / ((clean + toxic) * expected_share)
        )

    # One made-up occurrence, split like all real ones, keeps the ratio finite and favours neither class.
    ratio = F.log((toxic + share) / all_toxic) - F.log((clean + 1 - share) / all_clean)
    evidence = 2 * (surprise(toxic, share) + surprise(clean, 1 - share))
    significant = counts.filter(evidence > MIN_EVIDENCE).select(
        "ngram", ratio.alias("ratio")
    )
    features = significant.toArrow().sort_by("ngram")
    return features["ngram"].to_numpy(), features["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts of each class each n-gram occurs."""
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for toxic, text in zip(
            batch["toxic"].to_pylist(), _iter_text_views(batch["text"])
        ):
            counts[toxic, _merge_unique(hash_ngrams(text))] += 1
    seen = np.flatnonzero(counts[0] | counts[1])
    clean, toxic = counts[:, seen].astype(np.int64)
    yield pa.record_batch({"ngram": seen, "clean": clean, "toxic": toxic})


def _iter_text_views(texts: pa.Array) -> Iterator[memoryview]:
    """Each text of a batch, without a copy."""
    data, offsets = unpack(texts, np.uint8)
    return (data.data[start:end] for start, end in pairwise(offsets.tolist()))


def _merge_unique(chunks: Iterator[np.ndarray]) -> np.ndarray:
    """The distinct values of all chunks, ascending. No more than twice the number of possible hashes are ever held."""
    held, n_new = [np.empty(0, np.int32)], 0
    for chunk in chunks:
        held.append(chunk.astype(np.int32))
        n_new += len(chunk)
        if n_new > max(CHUNK_BYTES, len(held[0])):
            held, n_new = [distinct(np.concatenate(held))], 0
    return distinct(np.concatenate(held))


def _iter_ngram_indices(ngrams: np.ndarray, texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, which of the n-grams it holds, counted from 1."""
    positions = np.zeros(2**HASH_BITS, np.min_scalar_type(len(ngrams)))
    positions[ngrams] = np.arange(1, len(ngrams) + 1)
    for text in _iter_text_views(texts):
        yield _merge_unique(
            found[found > 0] for found in map(positions.take, hash_ngrams(text))
        )


def _pack_ngram_indices(ngrams: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(
        [positions.tobytes() for positions in _iter_ngram_indices(ngrams, texts)],
        pa.binary(),
    )
