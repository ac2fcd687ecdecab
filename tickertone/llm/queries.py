"""Predefined queries on the ``documents`` table in a data directory, one per operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from tickertone.llm import prefix_encoding
from tickertone.llm.exact_dedup import find_exact_duplicates
from tickertone.llm.fingerprints import fingerprint_documents
from tickertone.llm.language_id import fit_language_identifier, identify_languages
from tickertone.llm.licenses import fit_license_scanner, scan_licenses
from tickertone.llm.lm_scoring import fit_language_model, score_documents
from tickertone.llm.packing import chunk_documents, pack_chunks
from tickertone.llm.quality import fit_quality_classifier, score_quality
from tickertone.llm.simhash import find_near_duplicates
from tickertone.llm.token_counts import count_tokens
from tickertone.sources.readers import underutilizes_cores, read_parquet

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

TOKEN_LIMIT = 512

# Up to this size, a single task is faster than repartitioning.
_SMALL_TABLE_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table, repartitioning by id if it has too few splits to use all cores."""
    docs = read_parquet(
        spark, f"{data_dir.rstrip('/')}/documents.parquet", DOCUMENT_SCHEMA
    )
    if underutilizes_cores(docs, _SMALL_TABLE_BYTES):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    counts_df = count_tokens(read_documents(spark, data_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on a 75% split."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being prose and its ``keep`` flag."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_classifier(docs))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    encoder = prefix_encoding.PrefixEncoder.load()
    encoded_df = prefix_encoding.encode(read_documents(spark, data_dir), encoder)
    return encoded_df.withColumn(
        "decoded", prefix_encoding.decode("ids", encoder)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks_df = chunk_documents(read_documents(spark, data_dir))
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, both fit on a 90% split."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold(10) == 0
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.word_counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, fit_license_scanner(docs))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's phrase fingerprint as a hex string."""
    fingerprints_df = fingerprint_documents(read_documents(spark, data_dir))
    return fingerprints_df.selectExpr(
        "doc_id", "lower(hex(fingerprint)) AS fingerprint"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing the id. A null id hashes as the empty string, giving fold 0."""
    return expr(f"crc32(nvl(string(doc_id), '')) % {n_folds}")
