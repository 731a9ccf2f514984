"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
corpus tables. Every stage except the last returns input rows with all columns unchanged. Null text
is treated as empty, rows with a null id are processed normally, and empty input gives empty output.

Usage: `spark-submit corpus_pipeline.py CORPUS_FOLDER RESULT_FOLDER`. With `--sequences`, the
output contains the sequences and their token ids instead of one row per document chunk.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gaugewell.llm import queries
from gaugewell.llm.corpus import materialize
from gaugewell.llm.exact_dedup import drop_exact_duplicates
from gaugewell.llm.jaccard_join import drop_near_duplicates
from gaugewell.llm.mixing import mix_sources
from gaugewell.llm.toxicity import drop_toxic
from gaugewell.session import get_job_session


def toxicity(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a model trained on the corpus labels."""
    return drop_toxic(docs, queries.toxicity_model(spark, corpus_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping the row with the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Sample each row zero to three times so every source, including null, matches its weight."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def sequence_packing(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Pack the chunks of every row, including upsampled copies, into training sequences."""
    return queries.pack_and_describe(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    return _run_stages(STAGES, spark, corpus_dir)


def training_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sequences, with token ids, for the packing that `run` describes."""
    return queries.sequences(_run_stages(STAGES[:-1], spark, corpus_dir))


def _run_stages(stages: list[tuple], spark: SparkSession, corpus_dir: str) -> DataFrame:
    docs = queries.read_table(spark, corpus_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, corpus_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack a text corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="a new folder for the placed pieces")
    parser.add_argument(
        "--sequences", action="store_true", help="write the sequences instead"
    )
    options = parser.parse_args()
    pipeline_fn = training_sequences if options.sequences else run
    pipeline_fn(get_job_session("corpus pipeline"), options.corpus).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
