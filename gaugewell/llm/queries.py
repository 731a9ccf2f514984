"""Queries that run each corpus operator with production settings on `NAME.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit
from pyspark.sql.types import StructType

from gaugewell.llm.corpus import KEY, text_or_empty
from gaugewell.llm.exact_dedup import find_exact_duplicates
from gaugewell.llm.jaccard_join import find_near_duplicates
from gaugewell.llm.mixing import cyclic_weights, plan_mix
from gaugewell.llm.packing import pack_sequences, explode_pieces
from gaugewell.llm.repeated_passages import remove_repeated_passages
from gaugewell.llm.sharding import write_shards
from gaugewell.llm.token_files import read_token_files, write_token_files
from gaugewell.llm.tokenizing import Encoder, default_tokenizer_file
from gaugewell.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    toxicity_score,
    train_toxicity,
)
from gaugewell.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    classify_urls,
    train_url_model,
)
from gaugewell.llm.vector_search import quantize_embeddings, top_k_search
from gaugewell.operators.frames import literal_rows
from gaugewell.sources.shared import new_shared_path

SHARDS = 24
SEQUENCE_TOKENS = 1024
END_ID = 2
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])

URL_RULES = [
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and keep flag, after normalizing whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(*KEY)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.9 on three-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs_df, words=3, threshold=0.9).drop(*KEY)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards, read it back and return per-document metadata.

    `size` is the combined byte length of the document's text and id.
    """
    text_bytes = text_or_empty().cast("binary")
    digests = {
        "size": length(text_bytes).cast("long") + 8,
        "text_crc32": crc32(text_bytes),
    }
    docs_df = read_table(spark, data_dir, "documents")
    output_dir = new_shared_path(spark, "shards")
    sharded_df = write_shards(
        docs_df, output_dir, SHARDS, order=["doc_id", *digests.values()]
    )
    # Shards are balanced by row count, so adding a shard would move rows among all of them.
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.withColumns(digests).select(
        "doc_id", *digests, strategy, "shard", "slot", grown_shard
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame
) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a model trained on `labelled_df`."""
    rules_df = literal_rows(spark, URL_RULES, StructType.fromDDL(RULE_SCHEMA))
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules_df, train_url_model(labelled_df)
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_and_describe(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_score(toxicity_model(spark, data_dir)).alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(), score
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read it back and return per-document metadata."""
    output_dir = new_shared_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, _build_encoder(spark)
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for each embedding whose id is divisible by 50."""
    vectors_df = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k_search(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 25% holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def sequences(docs_df: DataFrame) -> DataFrame:
    """Tokenize and pack documents into training sequences of at most `SEQUENCE_TOKENS` tokens."""
    return pack_sequences(
        docs_df, _build_encoder(docs_df.sparkSession), SEQUENCE_TOKENS
    )


def pack_and_describe(docs_df: DataFrame) -> DataFrame:
    """Pack documents with `sequences` and return one row of metadata per packed piece."""
    return explode_pieces(sequences(docs_df)).drop(*KEY)


def _is_held_out() -> Column:
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return hash_bucket.eqNullSafe(2).alias("held_out")


def _build_encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark, default_tokenizer_file(), END_ID)
