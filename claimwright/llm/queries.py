"""Queries that apply each operator to a full table in a data directory and return a compact per-row report.

Texts and token ids are reported as digests, so two runs can be compared without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.alignment import LOOKED_UP, SIZES, align_documents
from claimwright.llm.archive_reader import read_index, read_records, resolve_revisits
from claimwright.llm.archive_writer import payload_digest, write_archives
from claimwright.llm.bpe import decode_documents, encode_documents
from claimwright.llm.jaccard_join import find_near_duplicate_groups
from claimwright.llm.line_dedup import drop_repeated_lines
from claimwright.llm.neighbours import build_index
from claimwright.llm.packing import chunk_documents, pack_pieces
from claimwright.llm.pii import find_personal_data
from claimwright.llm.quality import assess_quality
from claimwright.llm.simhash import find_simhash_groups
from claimwright.llm.spelling import group_variants, extract_words
from claimwright.llm.substring_dedup import remove_repeats
from claimwright.llm.toxicity import ToxicityModel, fit_toxicity_model
from claimwright.sources.tables import table_path
from claimwright.sources.workspace import resolve_output_folder, store

BASE_KINDS = ("email", "ip", "card", "phone")

QUERY_ID_STEP = 20
N_NEIGHBOURS = 20

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

N_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_documents_on_all_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for work far costlier than a shuffle. Repartition only if there are fewer partitions than cores."""
    docs = read_corpus_table(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0), N_NEIGHBOURS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return decode_documents(
        encode_documents(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in the packed training sequences."""
    chunks = chunk_documents(read_corpus_table(spark, data_dir))
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_bytes")).drop("token_bytes")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals and quality prediction. Very short or repetitive ones are always rejected."""
    predictions, _ = assess_quality(read_corpus_table(spark, data_dir))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return predictions.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality_probability",
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and remaining text digest."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity probability and predicted label."""
    docs = read_corpus_table(spark, data_dir)
    scored = train_toxicity_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-word passages seen in earlier documents; return each document's word counts and remaining text digest."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each page's payload size, digest, record type and revisit target."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, out_dir),
    )
    payload = F.when(F.col("error").isNull(), F.col("payload")).otherwise(
        F.raise_error(F.col("error"))
    )
    records = read_records(read_index(archives)).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
    )
    return resolve_revisits(
        store(records), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token counts under two tokenizers, alignment groups and links, and link frequencies."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(read_documents_on_all_cores(spark, data_dir))
    return aligned.select(
        F.col("doc_id").cast("long"), *SIZES, *LOOKED_UP, digest.alias("groups_sha256")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_simhash_groups(read_documents_on_all_cores(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's number of neighbours at edit distance 1 and the more frequent spelling it is a variant of."""
    return group_variants(extract_words(read_documents_on_all_cores(spark, data_dir)))
