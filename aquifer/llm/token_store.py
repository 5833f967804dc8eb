"""Compressed on-disk storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, while block compression prevents partial reads. Each
document is therefore a separate zstandard frame, and all frames share one dictionary trained on
serialized id arrays. A store is a directory containing:

``dictionary.zstd``
    The shared compression dictionary.
``shards/*.bin``
    A header (magic, bytes per id, SHA-256 of the dictionary), then frames in ascending ``doc_id`` order.
``index/``
    Parquet: each document's shard, byte offset and length, token count, and token offset within the shard.
``manifest.json``
    The dictionary hash and the id width. Written last as a commit marker; a store without it is incomplete.

Each task attempt writes shards under unique names, and Spark commits the index rows of only one
attempt. Orphaned files from failed or speculative attempts are therefore never read.
"""

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from aquifer.llm.tasks import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
)
from aquifer.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    ID_TYPE,
    Encoder,
    encoder_for,
    read_tokenizer_definition,
)
from aquifer.operators.joins import LookupTable
from aquifer.operators.sampling import sample_exact
from aquifer.operators.sequences import with_exclusive_cumsum
from aquifer.sources.storage import (
    checkpoint,
    exists,
    qualify_path,
    read_bytes,
    require_empty_dir,
    write_bytes,
)

HEADER = struct.Struct("<8sB32s")
MAGIC = b"AQTOKEN1"
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 1024

# Train the dictionary on the short documents in a random sample of SAMPLE_DOCUMENTS, since they benefit most.
SAMPLE_DOCUMENTS = 2000
SHORT_DOCUMENT_BYTES = 8192

INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        **dict.fromkeys(
            ("doc_id", "byte_offset", "n_bytes", "start", "n_tokens"), pa.int64()
        ),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenStore:
    """A committed token store at a location accessible to both Spark and PyArrow."""

    location: str
    dictionary: bytes
    id_bytes: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        end_id: int,
        tokenizer: str | None = None,
        id: str = "doc_id",
        text: str = "text",
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> Self:
        """Tokenize each text, append ``end_id``, and write a new store with one shard per shuffle partition.

        A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by
        text hash, and rows with a null id are dropped. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        require_empty_dir(spark, location)
        definition = read_tokenizer_definition(spark, tokenizer)
        text_df = select_id_and_text(docs, id, text)
        encoder = Encoder(definition)
        id_bytes = 2 if max(encoder.n_ids - 1, end_id) < 2**16 else 4
        sample_df = sample_exact(text_df, sample_documents, "doc_id").where(
            octet_length("text") <= SHORT_DOCUMENT_BYTES
        )
        texts = (
            sample_df.select("text")
            .distinct()
            .orderBy(xxhash64("text"))
            .limit(sample_documents)
            .toArrow()
        )
        samples = [
            ids.astype(f"<u{id_bytes}").tobytes()
            for ids in encoder.encode(texts[0].combine_chunks(), end_id)
        ]
        store = cls(qualify_path(spark, location), _train_dictionary(samples), id_bytes)

        write_bytes(spark, f"{location}/dictionary.zstd", store.dictionary)
        sort_keys = col("doc_id"), xxhash64("text")
        sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        index_df = map_batches(
            sorted_df, partial(store._write_shard, definition, end_id), INDEX_SCHEMA
        )
        index_df.write.parquet(f"{location}/index")
        manifest = {
            "dictionary_sha256": hashlib.sha256(store.dictionary).hexdigest(),
            "id_bytes": id_bytes,
        }
        write_bytes(spark, f"{location}/manifest.json", json.dumps(manifest).encode())
        return store

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing store. Raise ``ValueError`` if it is incomplete or the dictionary hash does not match."""
        if not exists(spark, f"{location}/manifest.json"):
            raise ValueError(f"{location} holds no finished token store")
        manifest = json.loads(read_bytes(spark, f"{location}/manifest.json"))
        dictionary = read_bytes(spark, f"{location}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {location} does not match its hash")
        return cls(qualify_path(spark, location), dictionary, manifest["id_bytes"])

    def index(self, spark: SparkSession) -> DataFrame:
        """Return the offset index, with ``start`` as each document's global token offset."""
        entries_df = self._entries(spark)
        shard_sizes_df = checkpoint(
            entries_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        shard_offsets = LookupTable.build(
            with_exclusive_cumsum(shard_sizes_df, "before", "size", ["shard"]).drop(
                "size"
            )
        )
        return (
            entries_df.join(shard_offsets.join_side, "shard")
            .withColumn("start", expr("before + start"))
            .drop("before")
        )

    def read(self, spark: SparkSession, where: Column | str = "true") -> DataFrame:
        """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

        ``where`` is a predicate on the index, and only the matching frames are fetched.
        """
        n_tasks = max(1, len(self._entries(spark).inputFiles()))
        sort_keys = ("shard", "byte_offset")
        selected_df = (
            self.index(spark)
            .where(where)
            .repartitionByRange(n_tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        return map_batches(selected_df, self._read_frames, DOCUMENT_SCHEMA)

    def frames(
        self, shard: str, byte_ranges: Iterator[tuple[int, int]]
    ) -> Iterator[np.ndarray]:
        """Yield the token ids at each (offset, length) byte range of a shard. Data loaders can call this without Spark."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        fs, shard_dir = self._shard_folder()
        with fs.open_input_file(f"{shard_dir}/{shard}") as file:
            if file.read(HEADER.size) != self._header():
                raise ValueError(
                    f"the shard {shard} was not written with this store's dictionary"
                )
            for byte_offset, n_bytes in byte_ranges:
                yield np.frombuffer(
                    decompressor.decompress(file.read_at(n_bytes, byte_offset)),
                    f"<u{self.id_bytes}",
                )

    def _entries(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.location}/index"
        )

    def _header(self) -> bytes:
        return HEADER.pack(
            MAGIC, self.id_bytes, hashlib.sha256(self.dictionary).digest()
        )

    def _shard_folder(self) -> tuple[pyarrow.fs.FileSystem, str]:
        # Hadoop does not percent-encode local paths, so they must not be parsed as URIs.
        location = self.location.removeprefix("file:").replace("s3a://", "s3://")
        return pyarrow.fs.FileSystem.from_uri(f"{location}/shards")

    def _write_shard(self, definition: str, end_id: int, batches: Batches):
        sized_batches = rebatch_by_size(batches, "text", ENCODE_BATCH_BYTES)
        if (first_batch := next(sized_batches, None)) is None:
            return
        encoder = encoder_for(definition)
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_checksum=True, write_dict_id=False
        )
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        fs, shard_dir = self._shard_folder()
        fs.create_dir(shard_dir)
        with fs.open_output_stream(f"{shard_dir}/{shard}", compression=None) as file:
            bytes_written, tokens_written = file.write(self._header()), 0
            for batch in chain([first_batch], sized_batches):
                encoded_docs = encoder.encode(batch["text"], end_id)
                frames = [
                    compressor.compress(ids.astype(f"<u{self.id_bytes}").tobytes())
                    for ids in encoded_docs
                ]
                byte_offsets = np.cumsum([bytes_written, *map(len, frames)])
                token_offsets = np.cumsum([tokens_written, *map(len, encoded_docs)])
                file.write(b"".join(frames))
                yield [shard] * len(batch), batch["doc_id"], byte_offsets[:-1], np.diff(
                    byte_offsets
                ), token_offsets[:-1], np.diff(token_offsets)
                bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]

    def _read_frames(self, batches: Batches):
        for batch in batches:
            for shard, group in groupby(batch.to_pylist(), itemgetter("shard")):
                entries, rows, buffered_bytes = list(group), [], 0
                for entry, ids in zip(
                    entries,
                    self.frames(
                        shard, map(itemgetter("byte_offset", "n_bytes"), entries)
                    ),
                ):
                    rows.append(
                        (
                            entry["doc_id"],
                            entry["start"],
                            len(ids),
                            ids.astype(ID_TYPE).tobytes(),
                        )
                    )
                    buffered_bytes += ids.nbytes
                    if buffered_bytes >= SLICE_BYTES or entry is entries[-1]:
                        yield zip(*rows)
                        rows, buffered_bytes = [], 0


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary on serialized id arrays, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]
