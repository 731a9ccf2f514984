"""Shared helpers for the corpus operators: document keys, materialization and row filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from gaugewell.operators.frames import broadcast_if_small
from gaugewell.sources.shared import new_shared_path

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

KEY = ["id_key", "text_key"]
KEY_SCHEMA = "id_key long, text_key long"

_MAX_ID = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the non-null `KEY` columns, which sort documents by ID with null IDs last.

    The text hash distinguishes different texts whose IDs are null or duplicated.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id_key"),
        xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the `KEY` columns and a non-null `text`."""
    return docs.select(col("doc_id").cast("long"), *document_key(), text_or_empty())


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless already configured, and return `docs`.

    Spark's default Arrow batches hold tens of megabytes of text, with several copies in off-heap
    memory.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    return docs


def write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Compute `df` once, write it to the shared directory and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has a known size.
    """
    return write_and_reload(df, new_shared_path(df.sparkSession, label), compression)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags`, which holds the `KEY` and a boolean `kept` for each row.

    If only some of the rows that share a key are marked as kept, exactly one is retained.
    """
    flags_by_key = keep_flags.groupBy(*KEY).agg(
        F.min("kept").alias("all"), F.max("kept").alias("some")
    )
    rejected_keys = broadcast_if_small(flags_by_key.filter(~col("all")))
    keyed_docs = docs.select(struct("*").alias("row"), *document_key())
    retained_docs = keyed_docs.join(rejected_keys, KEY, "left_anti")
    keys_to_dedup = rejected_keys.filter(col("some"))
    if not keys_to_dedup.isEmpty():
        retained_docs = retained_docs.unionByName(
            keyed_docs.join(keys_to_dedup, KEY, "left_semi").dropDuplicates(KEY)
        )
    return retained_docs.select("row.*")
