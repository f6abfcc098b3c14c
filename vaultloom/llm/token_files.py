"""Read and write flat token files: little-endian ids, a separator after each document, no index.

Tasks read and write byte ranges through Arrow's file systems (local, HDFS, S3, GCS and Azure),
because Spark has no splittable data source for binary files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from vaultloom.llm.arrays import list_array, iter_text_slices
from vaultloom.llm.columns import configure_workers, sanitize_text
from vaultloom.llm.tokenization import ENCODING_SLICE_BYTES, Vocabulary
from vaultloom.session import shuffle_partitions
from vaultloom.sources.files import arrow_path, qualify_path
from vaultloom.sources.scratch import Materialized


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: the document separator id and the width of each id in bytes."""

    separator: int
    id_bytes: int = 2

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file's `path` and `length` in bytes, without opening any files."""
    files_df = spark.read.option("recursiveFileLookup", "true").load(
        directory, "binaryFile"
    )
    return files_df.select("path", "length")


def count_tokens(
    files_df: DataFrame, layout: TokenFormat, block_tokens: int = 1 << 22
) -> DataFrame:
    """Count tokens per document in token files, given (path, length) rows as from `list_files`.

    Returns `path`, `ordinal` (zero-based document index in the file), `start` (token offset),
    `n_tokens` (excluding the separator), and `terminated` (whether a separator ends the document).

    Files are split into blocks that are scanned for separators independently, so all executors can
    read one large file in parallel. A prefix scan over per-block summary rows then gives each block
    the preceding document count and last end offset, even when a document spans many blocks.

    Adjacent separators delimit an empty document. Tokens after a file's last separator form an
    unterminated document, and trailing bytes shorter than an id are ignored. Duplicate file entries
    are read once. Empty files and rows with a null path or length are skipped. Other columns are
    ignored.
    """
    spark = files_df.sparkSession
    configure_workers(spark)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(layout, block_tokens, **block)
                yield batch.slice(index, 1).append_column(
                    "ends", list_array([len(ends)], ends)
                )

    blocks_df = (
        files_df.selectExpr("path", f"length DIV {layout.id_bytes} AS total")
        .where("path IS NOT NULL AND total > 0")
        .distinct()
        .selectExpr("*", f"explode(sequence(0L, total - 1, {block_tokens}L)) AS first")
        .repartition(shuffle_partitions(spark), "path", "first")
    )
    schema = "path string, total bigint, first bigint, ends array<bigint>"
    block_ends_df = Materialized(
        blocks_df.mapInArrow(scan_blocks, schema).where("size(ends) > 0")
    ).rows

    window_sql = "OVER (PARTITION BY path ORDER BY first)"
    summaries_df = block_ends_df.selectExpr(
        "path", "first", "size(ends) AS n", "array_max(ends) AS last"
    )
    prefix_df = summaries_df.selectExpr(
        "path",
        "first",
        f"sum(n) {window_sql} - n AS ended_before",
        f"lag(last, 1, -1L) {window_sql} AS previous_end",
    )
    spans_sql = """transform(ends, (stop, i) -> named_struct(
        'ordinal', ended_before + i, 'start', coalesce(get(ends, i - 1), previous_end) + 1,
        'stop', stop))"""
    return (
        block_ends_df.join(prefix_df, ["path", "first"])
        .selectExpr("path", "total", f"inline({spans_sql})")
        .selectExpr(
            "path",
            "ordinal",
            "start",
            "stop - start AS n_tokens",
            "stop < total AS terminated",
        )
    )


def _find_document_ends(
    layout: TokenFormat, size: int, path: str, total: int, first: int
) -> np.ndarray:
    """Return the file-relative token offsets of a block's separators.

    The final block also includes the end-of-file offset if the last document is unterminated.
    """
    count = min(size, total - first)
    file_system, location = arrow_path(path)
    with file_system.open_input_file(location) as file:
        content = file.read_at(count * layout.id_bytes, first * layout.id_bytes)
    if len(content) < count * layout.id_bytes:
        raise OSError(f"{path} is shorter than when it was listed")
    is_separator = np.frombuffer(content, layout.id_type) == layout.separator
    ends = first + np.flatnonzero(is_separator)
    return (
        np.append(ends, total)
        if first + count == total and not is_separator[-1]
        else ends
    )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    layout: TokenFormat,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, write one new flat file per task to `output_dir`, and return a manifest.

    The manifest has each document's `doc_id`, the `path` and `length` of its file, and its
    `ordinal` in that file. Read only the files in the manifest, since failed tasks may leave
    orphaned files. Null text is written as an empty document. Raises an error if a token id equals
    the separator or is too wide for the format.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    if vocabulary.tokenizer.get_vocab_size() > 256**layout.id_bytes:
        raise ValueError(
            f"the ids of {vocabulary.path} need more than {layout.id_bytes} bytes"
        )
    output_dir = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir}/tokens-{uuid.uuid4().hex}.bin"
        doc_ids = []
        file_system, location = arrow_path(path)
        file_system.create_dir(location.rpartition("/")[0])
        with file_system.open_output_stream(location, compression=None) as file:
            for batch in chain([first_batch], batches):
                for row_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                    file.write(
                        _encode_with_separators(
                            batch["text"][row_slice], vocabulary, layout
                        )
                    )
                doc_ids += batch["doc_id"].to_pylist()
            length = file.tell()
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, first_batch["doc_id"].type),
                "path": pa.repeat(path, len(doc_ids)),
                "length": pa.repeat(length, len(doc_ids)),
                "ordinal": np.arange(len(doc_ids)),
            }
        )

    texts_df = docs.select(col(key).alias("doc_id"), sanitize_text(text).alias("text"))
    schema = StructType([texts_df.schema["doc_id"]])
    schema.add("path", "string").add("length", "long").add("ordinal", "long")
    return Materialized(texts_df.mapInArrow(write_partition, schema)).rows


def _encode_with_separators(
    texts: pa.Array, vocabulary: Vocabulary, layout: TokenFormat
) -> np.ndarray:
    ids, counts = vocabulary.encode(texts)
    if (ids == layout.separator).any():
        raise ValueError(f"a text holds the separator {layout.separator}")
    return np.insert(ids, np.cumsum(counts), layout.separator).astype(layout.id_type)
