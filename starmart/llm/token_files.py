"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by document id.

Each task writes one file of *segments*, which hold a few megabytes of whole documents. A segment consists of
little-endian 64-bit words: ``MAGIC``, the CRC-32 of the rest, and three packed lists, namely the delta-encoded
document ids, each document's token count, and the token ids.

The Parquet table ``index`` lists every segment with its file, byte range, document id range and global token
offset. Spark commits it last, and readers only open the files it lists, so orphan files from failed tasks are
ignored.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    spark_partition_id,
    xxhash64,
)

from starmart.filesystem import HadoopDirectory
from starmart.llm.batches import Batches, map_batches, split_text_batches
from starmart.llm.corpus import select_id_and_text, read_table
from starmart.llm.ragged import to_binary_array, lengths_to_offsets
from starmart.llm.simple8b import WORD_DTYPE, PackedIntegers, pack
from starmart.llm.tokenizing import TOKEN_ID_DTYPE, read_tokenizer, worker_encoder
from starmart.operators.ordering import with_running_totals
from starmart.operators.skew import repartition_for_fanout
from starmart.operators.totals import sum_of
from starmart.scratch import materialize, new_scratch_path

MAGIC = b"TOKS8B01"

IdRange = tuple[int, int]

_SEGMENT_NUMBERS = (
    "part",
    "offset",
    "n_bytes",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_SEGMENT_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in _SEGMENT_NUMBERS)]
)


@dataclass(frozen=True)
class Segment:
    """Tokenized documents sorted by id. Those with a null id come last, with a length but no entry in ``doc_ids``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: PackedIntegers

    def to_bytes(self) -> bytes:
        deltas = np.diff(self.doc_ids, prepend=0).view(WORD_DTYPE)
        body = np.concatenate(
            [
                part.to_words()
                for part in (pack(deltas), pack(self.lengths), self.tokens)
            ]
        ).tobytes()
        return MAGIC + zlib.crc32(body).to_bytes(WORD_DTYPE.itemsize, "little") + body

    @classmethod
    def from_bytes(cls, content: bytes) -> Segment:
        words = np.frombuffer(content, WORD_DTYPE, len(content) // WORD_DTYPE.itemsize)
        if (
            not content.startswith(MAGIC)
            or len(words) < 2
            or zlib.crc32(words[2:]) != words[1]
        ):
            raise ValueError("A segment of token ids is damaged")
        deltas, rest = PackedIntegers.from_words(words[2:])
        lengths, rest = PackedIntegers.from_words(rest)
        tokens, _ = PackedIntegers.from_words(rest)
        return cls(
            np.cumsum(deltas.unpack().view(np.int64)),
            lengths.unpack().view(np.int64),
            tokens,
        )


def write_token_files(
    docs: DataFrame, location: str, end_id: int = 0, tokenizer_file: str | None = None
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new or empty directory.

    A null text is stored as ``end_id`` alone, and duplicate rows are preserved. Rows are sorted by id with nulls
    last, and ties are broken by a hash of the text. Empty input produces an empty index.
    """
    directory = HadoopDirectory(docs.sparkSession, location)
    if directory.names("*"):
        raise FileExistsError(f"{location} is not empty")
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sorted_docs = (
        select_id_and_text(docs)
        .withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_file, directory.uri, read_tokenizer(tokenizer_file), end_id
    )
    segments = materialize(map_batches(sorted_docs, write_partition, _SEGMENT_SCHEMA))
    with_offsets = with_running_totals(
        segments, [], ["part", "offset"], end=sum_of("n_tokens")
    )
    with_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{location}/index")


def read_token_files(
    spark: SparkSession, location: str, id_range: IdRange | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    If the inclusive ``id_range`` is given, only the segments and blocks that contain those documents are decoded.
    """
    index = spark.read.parquet(f"{location}/index")
    if id_range:
        index = index.filter(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )
    read_partition = partial(
        _read_segments, HadoopDirectory(spark, location).uri, id_range
    )
    return map_batches(
        repartition_for_fanout(index, "part", "offset"),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(uri: str, tokenizer: str, end_id: int, batches: Batches) -> Batches:
    text_batches = split_text_batches(batches)
    first_batch = next(text_batches, None)
    if first_batch is None:
        return
    task = TaskContext.get()
    encoder = worker_encoder(tokenizer)
    index_entries = []
    file_name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.s8b"
    fs, directory = _resolve_filesystem(uri)
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{file_name}") as file:
        for docs in chain([first_batch], text_batches):
            token_ids, lengths = encoder.encode(docs["text"], end_id)
            content = Segment(
                docs["doc_id"].drop_null().to_numpy(), lengths, pack(token_ids)
            ).to_bytes()
            index_entries.append(
                {
                    "file": file_name,
                    "part": task.partitionId(),
                    "offset": file.tell(),
                    "n_bytes": len(content),
                    "first_doc_id": pc.min(docs["doc_id"]).as_py(),
                    "last_doc_id": pc.max(docs["doc_id"]).as_py(),
                    "n_documents": len(docs),
                    "n_tokens": len(token_ids),
                }
            )
            file.write(content)
    yield pa.RecordBatch.from_pylist(index_entries, _SEGMENT_SCHEMA)


def _read_segments(uri: str, id_range: IdRange | None, batches: Batches) -> Batches:
    fs, directory = _resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{directory}/{entry['file']}") as file:
            segment = Segment.from_bytes(
                file.read_at(entry["n_bytes"], entry["offset"])
            )
        yield _segment_to_batch(segment, entry["start"], id_range)


def _segment_to_batch(
    segment: Segment, base_offset: int, id_range: IdRange | None
) -> pa.RecordBatch:
    start_row, end_row = 0, len(segment.lengths)
    if id_range:
        start_row = np.searchsorted(segment.doc_ids, id_range[0])
        end_row = max(start_row, np.searchsorted(segment.doc_ids, id_range[1], "right"))
    offsets = lengths_to_offsets(segment.lengths)[start_row : end_row + 1]
    null_doc_ids = pa.nulls(len(segment.lengths) - len(segment.doc_ids), pa.int64())
    token_ids = segment.tokens.unpack(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE)
    return pa.record_batch(
        {
            "doc_id": pa.concat_arrays([pa.array(segment.doc_ids), null_doc_ids])[
                start_row:end_row
            ],
            "start": base_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(token_ids, offsets - offsets[0]),
        }
    )


def stored_token_ids(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's token offset, token count and checksum."""
    location = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, corpus_dir, "documents"), location)
    return (
        read_token_files(spark, location)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
