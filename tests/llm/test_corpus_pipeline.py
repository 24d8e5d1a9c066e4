import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.workspace import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    load_reference_tokenizer,
    generate_words,
    split_words,
)


def write_labels(spark, data_dir, labels):
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {n: " ".join(generate_words(n, 80)) for n in range(40)} | dict(
        enumerate(EDGE_CASE_TEXTS[:5], 100)
    )
    # The toxic term is a nonsense word, and the email address is synthetic.
    rows = [
        (n, " ".join([*generate_words(n, 80), "snarglewort"])) for n in range(40, 60)
    ]
    rows += [
        (n, f"{text}\nAll rights reserved" if n < 12 else text)
        for n, text in clean_texts.items()
    ]
    rows += [
        (60, clean_texts[3]),
        (61, " ".join(apply_random_edits(generate_words(4, 80), 0, 1))),
        (62, "write to ann@example.com"),
    ]
    rows += [(None, "no id"), (63, "long " * 5_000)]
    write_labels(spark, tmp_path, [(n, int(n >= 40)) for n in range(60)])
    input_docs = docs = documents(spark, rows).withColumns(
        {"n_chars": F.lit(None).cast("long"), "n_lines": F.lit("mine")}
    )

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
    expected = {n: text for n, text in clean_texts.items() if split_words(text)}
    expected |= {
        0: f"{clean_texts[0]}\nAll rights reserved",
        62: "write to [EMAIL]",
        None: "no id",
        63: rows[-1][1],
    }
    actual = docs.collect()
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(row.n_chars == len(row.text) and row.n_lines == "mine" for row in actual)
    assert_input_columns_preserved(actual)

    token_ids = {doc_id: [] for doc_id in expected}
    reference_tokenizer = load_reference_tokenizer()
    for chunk in (
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
        .orderBy("piece")
        .collect()
    ):
        token_ids[chunk.doc_id] += np.frombuffer(chunk.token_bytes, "<u4").tolist()
    assert token_ids == {
        doc_id: [*reference_tokenizer.encode(text).ids, 0]
        for doc_id, text in expected.items()
    }


def test_deduplication_keeps_one_intact_copy_for_packing(spark, tmp_path):
    texts = {
        n: "\n".join(" ".join(generate_words(f"{n} {line}", 20)) for line in range(4))
        for n in (1, 20, 30)
    }
    rows = (
        [(n, texts[1]) for n in range(1, 13)]
        + [(20, texts[20])] * 12
        + [(30, texts[30])] * 2
    )
    documents(spark, [*rows, (40, None), (41, " \n")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_labels(spark, tmp_path, [])
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    actual = sorted(
        (chunk.doc_id, np.frombuffer(chunk.token_bytes, "<u4").tolist())
        for chunk in chunks
    )
    assert actual == [
        (doc_id, [*load_reference_tokenizer().encode(text).ids, 0])
        for doc_id, text in texts.items()
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
