"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A dataset is a folder with ``shards/*.arrows`` and a Parquet ``manifest`` that lists the shards in order. Documents
are packed contiguously across sequences, and only the last sequence of a shard is padded. Shard schema:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a large vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false on padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

Each task attempt writes a uniquely named file, and only the attempt that Spark accepts is recorded in the
manifest. Failed or retried tasks therefore cannot corrupt a dataset, and no shard needs to be renamed.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetload.llm.corpus import arrow_batches_of
from vetload.llm.encoding import Encoder, EncodingConfig
from vetload.llm.words import lengths_to_offsets, chunk_texts
from vetload.sources.folders import Folder

_MANIFEST_SCHEMA = (
    "shard int, file string, n_sequences long, n_tokens long, n_documents long"
)
# Bytes of text encoded per record batch. Shards are never split below this size just to increase parallelism.
_BATCH_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    *,
    sequence_length: int = 2048,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize the full texts into a new dataset in ``folder``, ordered by ``doc_id``, and return its manifest.

    A single shuffle range-partitions the texts by id, with about ``shard_bytes`` of text per partition. Each task
    streams its partition into one shard. ``folder`` must be accessible to PyArrow from every executor.

    A null or empty text is encoded as just the end token. Duplicate rows are all written; rows with the same id are
    ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces an empty manifest.
    Raises ``FileExistsError`` if the folder already contains a dataset.
    """
    spark = docs.sparkSession
    dataset = Folder(docs.sparkSession, folder)
    if is_complete_dataset(spark, folder):
        raise FileExistsError(f"{folder} already holds token files")
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = _shard_count(
        total_bytes, shard_bytes, spark.sparkContext.defaultParallelism
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = texts_df.repartitionByRange(n_shards, *sort_keys)

    write_partition = partial(_write_shard, dataset.uri, encoding, sequence_length)
    shards_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    cumulative_window = Window.orderBy("shard")
    offset_cols = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window)
        - F.col(f"n_{unit}s")
        for unit in ("sequence", "token")
    }
    with dataset.draft() as staging, arrow_batches_of(spark, _BATCH_BYTES):
        shards_df.withColumns(offset_cols).write.parquet(staging.path, mode="append")
        staging.publish_as(dataset / "manifest")
    return read_manifest(spark, folder)


def is_complete_dataset(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a complete dataset. The manifest is published last, atomically."""
    return (Folder(spark, folder) / "manifest").exists()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: its ``file`` relative to ``folder``, its counts, and its sequence and token offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(
    spark: SparkSession, folder: str, *, with_ids: bool = False
) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id, start, n_tokens, ids_crc32`` and optionally ``ids``.

    ``start`` is the document's token offset in the dataset, excluding padding. ``ids_crc32`` is the checksum of the
    token ids as little-endian 32-bit integers. Both ``n_tokens`` and ``ids_crc32`` include the end token.
    """
    manifest = read_manifest(spark, folder).select("file", "first_token")
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<long>" * with_ids
    )
    read_partition = partial(_read_shards, Folder(spark, folder).uri, with_ids)
    return manifest.repartitionByRange(
        max(manifest.count(), 1), "first_token"
    ).mapInArrow(read_partition, schema)


class ShardReader:
    """Zero-copy random access to the sequences of a memory-mapped shard on a mounted disk."""

    def __init__(self, path: str | Path):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))
        self._firsts = lengths_to_offsets([batch.num_rows for batch in self._batches])

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, position: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and bit-packed attention mask of one sequence, both as views of the file."""
        position = range(len(self))[position]
        batch_index = np.searchsorted(self._firsts, position, side="right") - 1
        batch = self._batches[batch_index]
        row_index = position - self._firsts[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def _shard_count(total_bytes: int, shard_bytes: int, n_cores: int) -> int:
    """Return about one shard per ``shard_bytes``, rounded to full task waves so the last wave leaves no cores idle."""
    n_waves = max(round(total_bytes / shard_bytes / n_cores), 1)
    return min(
        n_waves * n_cores, math.ceil(total_bytes / min(shard_bytes, _BATCH_BYTES))
    )


def _write_shard(
    uri: str, encoding: EncodingConfig, length: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_input_batch = next(rows, None)
    if first_input_batch is None:
        return
    batches = _pack_sequences(
        chain([first_input_batch], rows), Encoder(encoding), length
    )
    first_batch = next(batches)
    shard_id = TaskContext.get().partitionId()
    shard_path = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.arrows"
    entry = {
        "shard": pa.scalar(shard_id, pa.int32()),
        "file": shard_path,
        "n_sequences": 0,
        "n_tokens": 0,
        "n_documents": 0,
    }
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/{shard_path}") as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += batch.num_rows
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_documents"] += len(batch["doc_ids"].values)
    yield pa.RecordBatch.from_pylist([entry])


def _pack_sequences(
    rows: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of full sequences. Leftover tokens carry over to the next chunk; the final remainder is padded."""
    token_ids = np.empty(0, encoder.id_type)
    doc_ends = np.empty(0, np.int64)
    doc_ids = []
    for batch in rows:
        doc_ids += batch["doc_id"].to_pylist()
        for texts in chunk_texts(batch["text"], 2 * _BATCH_BYTES):
            new_ids, new_ends = encoder.documents(texts)
            token_ids, doc_ends = np.concatenate([token_ids, new_ids]), np.concatenate(
                [doc_ends, new_ends + len(token_ids)]
            )
            if n_packed := len(token_ids) // length * length:
                n_complete_docs = np.searchsorted(doc_ends, n_packed, side="right")
                yield _build_sequence_batch(
                    token_ids[:n_packed],
                    doc_ends[:n_complete_docs],
                    doc_ids[:n_complete_docs],
                    length,
                )
                token_ids = token_ids[n_packed:]
                doc_ends = doc_ends[n_complete_docs:] - n_packed
                doc_ids = doc_ids[n_complete_docs:]
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ends, doc_ids, length)


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ends: np.ndarray, doc_ids: list[int | None], length: int
) -> pa.RecordBatch:
    padded_ids, mask = (
        np.pad(values, (0, -len(token_ids) % length))
        for values in (token_ids, np.ones(len(token_ids), bool))
    )
    list_offsets = pa.array(
        np.searchsorted(
            doc_ends, np.arange(0, len(padded_ids) + 1, length), side="right"
        ),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded_ids), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, pa.array((doc_ends - 1) % length + 1, pa.int32())
            ),
        }
    )


def _read_shards(
    uri: str, with_ids: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        fs = LocalFileSystem(use_mmap=True)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        token_offset = entry["first_token"]
        with fs.open_input_file(f"{root}/{entry['file']}") as source:
            for doc_ids, documents in _unpack_documents(pa.ipc.open_stream(source)):
                doc_offsets = token_offset + lengths_to_offsets(
                    list(map(len, documents))
                )
                checksums = np.fromiter(map(zlib.crc32, documents), np.int64)
                columns = {
                    "doc_id": doc_ids,
                    "start": doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids_crc32": checksums,
                }
                if with_ids:
                    columns["ids"] = pa.array(documents).cast(pa.list_(pa.int64()))
                yield pa.record_batch(columns)
                token_offset = doc_offsets[-1]


def _unpack_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield the document ids and complete token arrays of the documents that end in each batch."""
    remainder = np.empty(0, "<u4")
    for batch in batches:
        doc_ends = batch["doc_ends"]
        split_points = (
            doc_ends.value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
            + doc_ends.values.to_numpy()
        )
        token_ids = np.concatenate(
            [remainder, batch["input_ids"].values.to_numpy()], dtype="<u4"
        )
        *documents, remainder = np.split(token_ids, split_points + len(remainder))
        if documents:
            yield batch["doc_ids"].values, documents
