from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimwright.llm import exchange
from claimwright.llm.elias_fano import decode_counts
from claimwright.llm.exchange import build_exchange
from claimwright.llm.fingerprints import hash_each, mix_hashes
from claimwright.llm.frequencies import map_with_frequencies
from claimwright.llm.tasks import text_bytes
from tests.llm.corpora import documents, generate_words, split_words


@pytest.mark.parametrize(
    "terabytes, n_levels", [(0, 1), (0.008, 1), (0.03, 2), (1, 2), (100, 3)]
)
def test_packets_per_block_are_bounded_for_any_input_size(spark, terabytes, n_levels):
    network = build_exchange(spark, int(terabytes * 1e12))
    min_blocks = max(3, terabytes * 1e12 / exchange.BLOCK_BYTES)
    assert (
        len(network.levels) == n_levels
        and min_blocks <= network.n_blocks <= 1.02 * min_blocks
    )
    assert sum(level.radix for level in network.levels) <= 1_024


def test_packets_per_level_scale_linearly_and_hot_keys_are_preaggregated(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 1)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 4)

    def build_packets_by_level(n_blocks, fingerprint_fn):
        blocks = (
            spark.range(n_blocks)
            .select(F.col("id").cast("int").alias("block"))
            .groupBy("block")
        )
        return build_exchange(spark, n_blocks).questions(blocks, fingerprint_fn)

    def make_unique_keys(block):
        return mix_hashes(np.arange(500, dtype=np.uint64), block["block"][0].as_py())

    assert [
        packets.count() for packets in build_packets_by_level(64, make_unique_keys)
    ] == [64 * 4] * 3
    assert [
        packets.count() for packets in build_packets_by_level(256, make_unique_keys)
    ] == [256 * 4] * 4
    final_packets = build_packets_by_level(
        64, lambda _: np.array([2**63 + 5], np.uint64)
    )[-1].collect()
    assert [decode_counts(packet["values"]).tolist() for packet in final_packets] == [
        [16]
    ] * 4


@pytest.mark.parametrize("terabytes, most_bytes", [(0.001, 3), (0.03, 6.3), (100, 12)])
def test_total_shuffle_bytes_per_fingerprint_are_bounded(spark, terabytes, most_bytes):
    rng, bytes_per_key = np.random.default_rng(1), 0
    for level in build_exchange(spark, int(terabytes * 1e12)).levels:
        keys = np.sort(
            rng.integers(0, level.radix * level.stride << 32, 1_000_000, np.uint64)
        )
        counts = rng.geometric(0.9, len(keys))
        packets = level.send(0, keys, counts)
        remainders, values, _ = level.open(packets)
        assert np.array_equal(
            remainders, keys % (level.stride << 32)
        ) and np.array_equal(values, counts)
        bytes_per_key += packets.nbytes / len(keys)
    assert bytes_per_key < most_bytes


@pytest.mark.parametrize("max_fan_out", [1_024, 7, 3])
def test_frequencies_match_reference_counts_for_any_number_of_levels(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 700)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    texts = [
        " ".join(["everywhere", *generate_words(seed, seed % 40, vocabulary=1_500)])
        for seed in range(150)
    ] + [None, ""]
    n_calls = spark.sparkContext.accumulator(0)

    def compute_fingerprints(text):
        n_calls.add(1)
        return hash_each(set(text.split()))

    def get_word_frequencies(block, lookup_frequencies):
        words = [
            word for text in block["text"].to_pylist() for word in set(text.split())
        ]
        return pa.table([words, lookup_frequencies(hash_each(words))], schema)

    schema = pa.schema({"word": pa.string(), "frequency": pa.int64()})
    docs = documents(spark, texts).select("doc_id", text_bytes().alias("text"))
    actual = Counter(
        map(
            tuple,
            map_with_frequencies(
                docs, compute_fingerprints, get_word_frequencies, schema
            ).collect(),
        )
    )
    expected = Counter(word for text in texts for word in set(split_words(text)))
    assert actual == {(word, n): n for word, n in expected.items()}
    assert n_calls.value == len(texts)
