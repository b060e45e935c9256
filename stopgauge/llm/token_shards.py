"""Read and write a tokenized corpus as compressed shards with random access to documents.

An output folder contains ``shards``, files in the ``seekable`` format with one record of little-endian
ids per document, and ``manifest``, a Parquet table with one row per file. Each task attempt writes to
unique file names, and readers only open files listed in the manifest, which Spark commits. Failed or
duplicate task attempts therefore never affect readers.
"""

import itertools
import os
import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from stopgauge.llm.batches import SLICE_BYTES, slices_by_weight, text_slices
from stopgauge.llm.documents import DOC_KEY, NULL_ID_SENTINEL, select_keyed_texts
from stopgauge.llm.intermediates import store
from stopgauge.llm.seekable import SeekableReader, SeekableWriter
from stopgauge.llm.text_encoder import TextEncoder, unpack_token_ids
from stopgauge.sources.storage import StoragePath, resolve_arrow_location
from stopgauge.windows import SplitWindow

DOCUMENTS_PER_SHARD = 100_000

# Large partitions avoid small output files and improve the word cache hit rate. Texts are sent
# to Python in Arrow batches of a few megabytes.
_LARGE_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SHARD_SCHEMA = "task int, part int, file string, first_doc long, last_doc long, n_tokens long, id_bytes int"


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write shards sorted by ``doc_id``.

    ``folder`` must not exist yet, and must be on a file system that Arrow can access from the executors.
    Token ids are stored in two bytes if the whole vocabulary fits, and in four otherwise.

    A null or empty text encodes to just ``end_id``. Rows are not deduplicated: rows with the same
    ``doc_id`` are adjacent in a deterministic order, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    target = StoragePath(documents.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    write_partition = partial(
        _write_shards,
        folder=target.uri,
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id=end_id,
        documents_per_shard=documents_per_shard,
    )
    sorted_docs = (
        select_keyed_texts(documents)
        .orderBy(*DOC_KEY)
        .withColumn("task", spark_partition_id())
    )
    shards = store(
        sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA),
        "shards",
        _LARGE_TASK_CONF,
    )
    manifest = SplitWindow((), "part", "task").sum_before(
        shards, "start", col("n_tokens")
    )
    manifest.drop("task", "part").write.parquet(f"{target}/manifest")


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``doc_ids`` is given, shards are pruned by id range and only the matching frames are read.
    ``token_ids`` is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers. The
    read fails on a frame checksum mismatch.
    """
    source = StoragePath(spark, folder).uri
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    manifest = spark.read.parquet(f"{source}/manifest")
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(max(1, manifest.count()), "start").mapInArrow(
        partial(_read_shards, folder=source, wanted=requested_ids, packed=packed),
        schema,
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    documents_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition)
    id_type = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    )
    end_bytes = np.array(end_id, id_type).tobytes()

    def iter_records() -> Iterator[tuple[int, int, bytes]]:
        for rows in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            encoded = encoder.encode(rows["text"])
            ids_per_doc = np.split(
                encoded.values.to_numpy().astype(id_type),
                encoded.offsets.to_numpy()[1:-1],
            )
            for task, doc, token_ids in zip(
                rows["task"].to_pylist(), rows["doc"].to_pylist(), ids_per_doc
            ):
                yield task, doc, token_ids.tobytes() + end_bytes

    fs, path = resolve_arrow_location(f"{folder}/shards")
    fs.create_dir(path)
    for part, records in itertools.groupby(
        enumerate(iter_records()), lambda item: item[0] // documents_per_shard
    ):
        file_name, size = f"{uuid.uuid4().hex}.zst", 0
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            writer = SeekableWriter(stream)
            for _, (task, doc, record) in records:
                writer.add(doc, record)
                size += len(record)
            writer.finish()
        yield pa.record_batch(
            {
                "task": pa.array([task], pa.int32()),
                "part": pa.array([part], pa.int32()),
                "file": [file_name],
                "first_doc": [writer.keys[0]],
                "last_doc": [writer.keys[-1]],
                "n_tokens": [size // id_type.itemsize],
                "id_bytes": pa.array([id_type.itemsize], pa.int32()),
            }
        )


def _read_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    wanted: np.ndarray | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_location(f"{folder}/shards")
    for shard in (row for batch in batches for row in batch.to_pylist()):
        if (
            wanted is not None
            and not (
                (wanted >= shard["first_doc"]) & (wanted <= shard["last_doc"])
            ).any()
        ):
            continue
        with fs.open_input_file(f"{path}/{shard['file']}") as file:
            reader = SeekableReader(file, shard["file"])
            starts = reader.plain_offsets // shard["id_bytes"]
            lengths = np.diff(starts)
            selected = (
                np.arange(len(lengths))
                if wanted is None
                else np.flatnonzero(np.isin(reader.keys, wanted))
            )
            for indices in (
                selected[chunk]
                for chunk in slices_by_weight(lengths[selected], SLICE_BYTES)
            ):
                ids = [
                    np.frombuffer(record, f"<u{shard['id_bytes']}")
                    .astype("<u4")
                    .tobytes()
                    for record in reader.records(indices)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            reader.keys[indices],
                            mask=reader.keys[indices] == NULL_ID_SENTINEL,
                        ),
                        "start": shard["start"] + starts[indices],
                        "n_tokens": lengths[indices],
                        "token_ids": (
                            pa.array(ids, pa.binary())
                            if packed
                            else unpack_token_ids(ids)
                        ),
                    }
                )
