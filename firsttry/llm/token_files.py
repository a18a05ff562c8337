"""Write a corpus as token ids in seekable zstandard files, and read documents back from them.

The output folder contains ``files/`` (see ``seekable``) and a Parquet ``manifest/``. Each task
attempt writes uniquely named files. The manifest is committed last and lists only files from
successful attempts. Readers use the manifest, so executor loss never exposes partial or duplicate
files.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from firsttry.llm.arrays import split_by_size
from firsttry.llm.encoding import TokenEncoder
from firsttry.llm.frames import clean_text, limit_arrow_batch_size
from firsttry.llm.seekable import TokenFileReader, TokenFileWriter
from firsttry.llm.words import iter_text_chunks
from firsttry.operators.in_task import register_pickle_by_value
from firsttry.session import get_shuffle_partitions
from firsttry.sources import files

ENCODE_BATCH_BYTES = 4 * 2**20
READ_BATCH_TOKENS = 2**20
MANIFEST_SCHEMA = """file string, task int, number int, n_documents long, n_tokens long,
    first_doc_id long, last_doc_id long"""


@dataclass(frozen=True)
class TokenLayout:
    """Tokenization and file layout settings.

    With ``parse_special_tokens``, special token strings in the text are encoded as their ids, as
    in the tokenizers library; otherwise they are treated as ordinary text.
    """

    end_id: int
    parse_special_tokens: bool = True
    frame_bytes: int = 2**16
    file_tokens: int = 2**27


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, layout: TokenLayout
) -> None:
    """Tokenize each text in full, append the end token, and write the ids in ``doc_id`` order.

    Null or empty text produces only the end token. Null document ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Empty input produces an empty manifest.
    The tokenizer file is read on the driver; ``folder`` must not already contain a manifest.
    """
    limit_arrow_batch_size(docs.sparkSession)
    uri = files.qualify_path(docs.sparkSession, f"{folder}/files")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # The last key is only a salt to spread heavily duplicated rows across tasks.
    sort_keys = ["doc_id", "text_hash", "origin"]
    manifest = (
        docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("task"))
        .mapInArrow(partial(_write_partition, uri, definition, layout), MANIFEST_SCHEMA)
    )
    offset_expr = "sum(n_tokens) OVER (ORDER BY task, number) - n_tokens AS start"
    manifest.selectExpr("* EXCEPT (task, number)", offset_expr).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id, start, ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset in the corpus. With ``as_bytes``, ``ids`` is packed
    little-endian uint32 binary instead of an array. Only files and frames containing a requested
    document are read, and each frame is verified against its checksum.
    """
    uri = files.qualify_path(spark, f"{folder}/files")
    wanted = None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return manifest.mapInArrow(partial(_read_files, uri, wanted, as_bytes), schema)


def _write_partition(
    uri: str, definition: str, layout: TokenLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = TokenEncoder(definition, layout.parse_special_tokens)
    id_bytes = 2 if max(encoder.vocabulary_size - 1, layout.end_id) < 2**16 else 4
    end_token = np.array([layout.end_id], np.uint32)

    def encode_documents() -> Iterator[tuple]:
        n_tokens = 0
        for batch in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            partition_id = batch["task"][0].as_py()
            doc_ids = batch["doc_id"].to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(batch["text"]), strict=True):
                yield (
                    partition_id,
                    n_tokens // layout.file_tokens,
                ), doc_id, np.concatenate([ids, end_token])
                n_tokens += len(ids) + 1

    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    for (partition_id, file_number), file_docs in groupby(
        encode_documents(), key=lambda doc: doc[0]
    ):
        file_name = (
            f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex}.zst"
        )
        with fs.open_output_stream(f"{root}/{file_name}", compression=None) as stream:
            writer = TokenFileWriter(stream, id_bytes, layout.frame_bytes)
            for _, doc_id, ids in file_docs:
                writer.add(doc_id, ids)
            index = writer.finish()
        known_doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        yield pa.record_batch(
            {
                "file": [file_name],
                "task": np.int32([partition_id]),
                "number": np.int32([file_number]),
                "n_documents": [len(index)],
                "n_tokens": [int(index["n_tokens"].sum())],
                "first_doc_id": pa.array(known_doc_ids[:1], pa.int64()),
                "last_doc_id": pa.array(known_doc_ids[-1:], pa.int64()),
            }
        )


def _read_files(
    uri: str,
    wanted: np.ndarray | None,
    as_bytes: bool,
    manifest: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        if wanted is None or _may_contain_ids(entry, wanted):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                reader = TokenFileReader(stream)
                yield from _read_documents(reader, entry["start"], wanted, as_bytes)


def _may_contain_ids(entry: dict, wanted: np.ndarray) -> bool:
    first = entry["first_doc_id"]
    last = entry["last_doc_id"]
    return first is not None and wanted.searchsorted(first) < wanted.searchsorted(
        last, "right"
    )


def _read_documents(
    reader: TokenFileReader,
    token_offset: int,
    wanted: np.ndarray | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(len(reader.index))
    if wanted is not None:
        positions = positions[
            reader.index["has_id"] & np.isin(reader.index["doc_id"], wanted)
        ]
    for chunk in split_by_size(reader.index["n_tokens"][positions], READ_BATCH_TOKENS):
        entries = reader.index[positions[chunk]]
        documents = [
            ids.astype("<u4") for ids in reader.documents(positions[chunk].tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": token_offset + reader.starts[positions[chunk]],
                "ids": (
                    pa.array([ids.tobytes() for ids in documents])
                    if as_bytes
                    else pa.array([ids.view("<i4") for ids in documents])
                ),
            }
        )


register_pickle_by_value(__name__)
