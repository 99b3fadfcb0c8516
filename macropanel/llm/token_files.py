"""Read and write a tokenized corpus as binary files that a training loop can memory-map.

The corpus is range-partitioned by doc ID into shards of two files each:

- `NNNNNN.ids`: the concatenated token IDs of the shard's documents, as little-endian unsigned
  16-bit integers, or 32-bit if the vocabulary requires it.
- `NNNNNN.index`: eight magic bytes, one byte for the token ID width, eight bytes for the first
  doc ID, and two Elias-Fano sequences: doc IDs relative to the first, and document boundaries.

The `manifest` Parquet table lists the shards. It is committed last, so its presence marks the output as complete.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.batches import (
    BatchColumns,
    select_id_and_text,
    map_groups,
    map_partitions,
)
from macropanel.llm.byte_bpe import ID_TYPE, ByteBpe, load_byte_bpe
from macropanel.llm.elias_fano import EliasFano
from macropanel.llm.id_ranges import compute_range_bounds, with_id_range
from macropanel.llm.ragged import as_binaries, lengths_to_offsets, run_offsets
from macropanel.llm.vocabularies import broadcast_vocabulary
from macropanel.runtime import shuffle_partitions
from macropanel.runtime.files import exists, resolve_hadoop_path

DOCS_PER_SHARD = 2_000
IDS_PER_READ = 1 << 20

_MAGIC_BYTES = b"EFIDS\x00\x00\x01"
_HEADER = struct.Struct("<8sBq")
_MANIFEST_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, n_docs long, n_ids long"
)


class Shard:
    """A random-access reader for one shard. `folder` is an absolute path or a URI; Spark is not required."""

    def __init__(self, folder: str, shard_id: int):
        self._files, self._stem = _shard_stem(folder, shard_id)
        with self._files.open_input_stream(f"{self._stem}.index") as index_file:
            magic, width, self._first_doc_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{self._stem}.index is not an index of token ids.")
            self._id_type = np.dtype(f"<u{width}")
            self._doc_ids = EliasFano.read(index_file)
            self.boundaries = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at `index` in the shard."""
        return self.ids(*self.boundaries.select(index, index + 2).tolist())

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        """Return the doc IDs at positions `[start, stop)`."""
        return self._doc_ids.select(start, stop).view(np.int64) + self._first_doc_id

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions `[start, stop)`. Raises ValueError if the file is truncated."""
        width = self._id_type.itemsize
        with self._files.open_input_file(f"{self._stem}.ids") as file:
            return np.frombuffer(
                file.read_at((stop - start) * width, start * width),
                self._id_type,
                stop - start,
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> None:
    """Encode `text`, append `end_id` to each document, and write the token IDs in `doc_id` order.

    The folder must not exist yet, and both Spark and Arrow must be able to reach it from every executor.
    Null or empty text is written as just `end_id`. Rows with duplicate IDs are all written, ordered by
    text. Rows with a null ID cannot be ordered and are dropped.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    output_uri = _qualify_uri(spark, folder)
    texts_df = select_id_and_text(docs).dropna(subset="doc_id")
    manifest_df = map_groups(
        with_id_range(texts_df, compute_range_bounds(texts_df, docs_per_shard)),
        "id_range",
        lambda batches: [
            _write_shard(batches, output_uri, load_byte_bpe(vocabulary.value), end_id)
        ],
        _MANIFEST_SCHEMA,
        order_by=["doc_id", "text"],
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    input_uri = _qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(Shard(input_uri, row["shard"]), row["start"])

    # The unpartitioned window runs in one task, but the manifest has at most about `id_ranges.MAX_RANGES` rows.
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards_df = spark.read.parquet(f"{folder}/manifest").select(
        "shard", shard_offset.alias("start")
    )
    repartitioned_df = shards_df.repartition(shuffle_partitions(spark))
    return map_partitions(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: ByteBpe, end_id: int
) -> BatchColumns:
    first_batch = next(batches)
    shard_id = first_batch["id_range"][0].as_py()
    files, stem = _shard_stem(folder, shard_id)
    id_type = np.dtype("<u2" if max(tokenizer.size - 1, end_id) < 1 << 16 else "<u4")
    doc_id_chunks, lengths = [], []
    with _atomic_output(files, f"{stem}.ids") as output:
        for batch in chain([first_batch], batches):
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            output.write(ids.astype(id_type).data)
            doc_id_chunks.append(batch["doc_id"].to_numpy().copy())
            lengths.append(np.diff(offsets))

    doc_ids = np.concatenate(doc_id_chunks)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    with _atomic_output(files, f"{stem}.index") as output:
        output.write(_HEADER.pack(_MAGIC_BYTES, id_type.itemsize, doc_ids[0]))
        EliasFano.of((doc_ids - doc_ids[0]).view(np.uint64)).write(output)
        EliasFano.of(boundaries).write(output)
    return [[shard_id], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], boundaries[-1:]]


def _read_shard(shard: Shard, shard_offset: int) -> Iterator[BatchColumns]:
    boundaries = shard.boundaries.select(0, len(shard) + 1).view(np.int64)
    for start, stop in pairwise(run_offsets(boundaries[:-1] // IDS_PER_READ).tolist()):
        offsets = boundaries[start : stop + 1]
        ids = as_binaries(
            shard.ids(offsets[0], offsets[-1]).astype(ID_TYPE), offsets - offsets[0]
        )
        yield [
            shard.doc_ids(start, stop),
            shard_offset + offsets[:-1],
            np.diff(offsets),
            ids,
        ]


@contextmanager
def _atomic_output(files: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success. Task attempts write identical bytes, so a race is harmless."""
    files.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with files.open_output_stream(temp_path) as output:
        yield output
    files.move(temp_path, path)


def _shard_stem(folder: str, shard_id: int) -> tuple[FileSystem, str]:
    files, path = FileSystem.from_uri(folder)
    return files, f"{path}/{shard_id:06}"


def _qualify_uri(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
