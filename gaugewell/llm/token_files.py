"""Writing and reading a corpus as bit-packed token files.

Each task attempt writes uniquely named files, and Spark commits the manifest that lists them.
Orphaned files from failed or speculative attempts are therefore never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from gaugewell.llm.arrays import split_batches, to_binary
from gaugewell.llm.bit_packing import TokenFile, TokenFileWriter
from gaugewell.llm.corpus import (
    KEY,
    limit_arrow_batch_size,
    select_keyed_texts,
    materialize,
)
from gaugewell.llm.ordering import with_exclusive_prefix_sums
from gaugewell.llm.tokenizing import Encoder
from gaugewell.sources.files import exists, resolve_hadoop_path

FILE_TOKENS = 1 << 27

_FILE_SCHEMA = (
    "file string, part long, first_doc_id long, last_doc_id long, tokens long"
)
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    encoder: Encoder,
    tokens_per_file: int = FILE_TOKENS,
) -> None:
    """Tokenize the documents and write them to a new directory in ascending `doc_id` order.

    `output_dir` must be accessible to PyArrow on the executors. Files use the `bit_packing` format
    and roll over once they hold at least `tokens_per_file` tokens. A `manifest` Parquet table lists
    each `file` with its `first_doc_id`, `last_doc_id`, `tokens` and global token offset `start`.

    Null or empty text encodes to just the end token, and a document is never split across files.
    Rows are not deduplicated. Null ids sort last, and rows with the same id are ordered by text
    hash. Empty input produces an empty manifest.
    """
    if exists(docs_df.sparkSession, output_dir):
        raise FileExistsError(output_dir)
    uri = _resolve_uri(docs_df.sparkSession, output_dir)
    bit_width = max(1, encoder.greatest_id.bit_length())

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        batch_iter = split_batches(batches)
        for part, first_batch in enumerate(batch_iter):
            filename = f"{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{path}/{filename}") as sink:
                writer = TokenFileWriter(sink, bit_width)
                for batch in chain([first_batch], batch_iter):
                    writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
                    if writer.total >= tokens_per_file:
                        break
                writer.finish()
            doc_ids = pa.array(writer.doc_ids or [None], pa.int64())
            stats = {
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "tokens": [writer.total],
            }
            yield pa.record_batch({"file": [filename], "part": [part]} | stats)

    sorted_df = (
        select_keyed_texts(limit_arrow_batch_size(docs_df))
        .repartitionByRange(*KEY)
        .sortWithinPartitions(*KEY)
    )
    files_df = sorted_df.mapInArrow(write_partition, _FILE_SCHEMA).withColumn(
        "task", spark_partition_id()
    )
    files_df = with_exclusive_prefix_sums(
        materialize(files_df, "token-files"), ["tokens"], ["task", "part"]
    )
    manifest_df = files_df.withColumnRenamed("tokens_before", "start").drop(
        "task", "part"
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start` and token `ids` as bytes."""
    uri = _resolve_uri(spark, input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_document_batches(TokenFile(source), entry["start"])

    manifest_df = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    repartitioned_df = manifest_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _read_document_batches(
    file: TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    num_docs = len(file.offsets) - 1
    null_ids = pa.nulls(num_docs - len(file.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(file.doc_ids), null_ids])
    batch_starts = np.flatnonzero(
        np.diff(file.offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], num_docs]):
        offsets = file.offsets[start : end + 1]
        token_ids = to_binary(file.read(offsets[0], offsets[-1]), offsets - offsets[0])
        doc_starts = base_offset + offsets[:-1]
        yield pa.record_batch(
            {"doc_id": doc_ids[start:end], "start": doc_starts, "ids": token_ids}
        )


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Return a fully qualified URI, so that PyArrow and Spark resolve to the same location."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()
