"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages that
need a model fit it on their own input. Every stage except the last only filters rows, preserving
their values and any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tickertone.llm.language_id import fit_language_identifier, filter_by_language
from tickertone.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tickertone.llm.quality import fit_quality_classifier, filter_by_quality
from tickertone.llm.queries import read_documents
from tickertone.llm.survivors import drop_exact_duplicates, drop_near_duplicates
from tickertone.session import build_session
from tickertone.workspace import write_intermediate


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents and documents with no words.

    Only the text is evaluated, so duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs, fit_quality_classifier(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language in the ``lang`` column.

    Rows with a null ``lang`` are excluded from training but still classified by their text. If no
    row has a language label, only documents with no letters are dropped.
    """
    return filter_by_language(docs, fit_language_identifier(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest text in each group, breaking ties by smallest id (nulls last). Null text is
    treated as empty, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents connected by SimHashes within a Hamming distance of 3.

    Keeps the smallest id (nulls last) in each group. Documents with no words form a single group,
    and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids, their checksum and its position in a sequence.

    Null or empty text yields a single end-of-text token. Duplicate rows are packed separately.
    """
    return pack_chunks(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
