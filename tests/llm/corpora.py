"""Small synthetic corpora and reference implementations of word splitting and tokenization."""

import random
import re
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugewell.llm.tokenizing import default_tokenizer_file

END_ID = 2
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Column names the operators use themselves, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    row key id_key text_key size slot shard bucket page node root copies kept score weight target
    range serial shift piece start length offset ids anchor position toxic host path rule verdict
""".split()


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns operators must ignore."""
    fields = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random synthetic words, separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids(text: str | None, tokenizer_file: str | None = None) -> list[int]:
    """Encode a whole document directly with the tokenizer and append `END_ID`."""
    tokenizer = _tokenizer(tokenizer_file or default_tokenizer_file())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the sample corpus."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
