"""Turn raw documents into packed training sequences using the ``footfall.llm`` operators.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as the next
stage's input, so no stage is recomputed. Every stage except the last preserves its input columns, and all stages
accept an empty table.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from footfall.llm.documents import materialize
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.mixing import SourceMix, assign_cyclic_weights
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.packing import assemble_sequences, pack_documents
from footfall.llm.queries import (
    SOURCE_WEIGHTS,
    read_documents,
    get_tokenizer_path,
    filter_training_rows,
    with_checksums,
)
from footfall.session import build_session
from footfall.sources.storage import hadoop_uri


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or resembles none of the languages in ``lang``."""
    model = train_language_model(filter_training_rows(docs))
    identified = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return identified.filter(~col("rejected")).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping a single row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the smallest id per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, dropping texts without words. Repeated rows keep their id."""
    return SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including repeated rows, into sequences of at most 2,048 tokens."""
    return with_checksums(pack_documents(docs, get_tokenizer_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, discarding each stage's files once the next one's are written."""
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    segments = run(build_session("footfall corpus"), args.data_dir)
    assemble_sequences(segments).write.parquet(hadoop_uri(args.output))


if __name__ == "__main__":
    main()
