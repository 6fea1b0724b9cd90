"""Compressed binary storage for token ids, with random access by document.

Each document is one zstandard frame. Short documents compress poorly on their own, so all frames share a dictionary
trained on serialized id arrays. A store has this directory layout:

    frames/*.zst      concatenated frames, in ascending ``doc_id`` order within and across files
    index/            Parquet: each document's file, byte offset, byte length, token offset and token count
    files/            Parquet: each file's global token offset
    dictionary.zdict  the shared dictionary
    store.json        the dictionary's SHA-256 and the id dtype; written last as the completion marker

Each task attempt writes a uniquely named file, and only the attempt that Spark commits is recorded in the index.
Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64
from tokenizers import Tokenizer

from matinee.llm.batches import (
    PerWorker,
    lengths_to_offsets,
    unpack_list_array,
    slice_batches,
)
from matinee.llm.documents import sanitize_text
from matinee.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    TOKEN_IDS_TYPE,
    TOKENIZER_FILE,
    WordwiseEncoder,
    read_vocabulary,
)
from matinee.sources.files import HadoopFileSystem

_INDEX_SCHEMA = "doc_id long, file string, byte_offset long, n_bytes long, token_offset long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, packed_ids binary"
# A dictionary only helps compress the start of a frame, so train it on text prefixes.
_SAMPLE_CHARS = 4_096
_MIN_SAMPLE_BYTES = 2**14
_TOKENIZER_BATCH_SIZE = 128
_IDS_PER_BATCH = 2**20


class TokenStore:
    """A token store rooted at ``folder``, which must be on a file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self.folder = self._files.qualified(folder)

    def write(
        self,
        documents: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        max_samples: int = 2_000,
        dictionary_bytes: int = 2**16,
    ) -> None:
        """Tokenize each text without truncation and write the token ids. The folder must be empty or not exist.

        A null or empty text is stored as just ``end_id``. Null document ids sort first, and rows with duplicate ids are
        all stored, ordered by text hash. Empty input creates an empty store. Other columns are ignored. Strings that
        look like special tokens are encoded as ordinary text.

        Args:
            documents: Rows with an integer ``doc_id`` and a ``text``.
            end_id: The end-of-document token id.
            tokenizer_path: A ``tokenizers`` JSON file. Defaults to ``TOKENIZER_FILE`` in ``TOKENIZER_DIR``.
            max_samples: The maximum number of documents used to train the dictionary. Only affects compression.
            dictionary_bytes: The maximum size of the dictionary.
        """
        if self._files.names(self.folder):
            raise FileExistsError(self.folder)
        tokenizer_json = read_vocabulary(self.spark, tokenizer_path, TOKENIZER_FILE)
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )

        serializer = TokenIdSerializer(tokenizer_json, end_id)
        dictionary = _train_dictionary(
            serializer.serialize(_sample_texts(texts, max_samples)), dictionary_bytes
        )
        fs, root = _resolve_filesystem(self.folder)
        fs.create_dir(f"{root}/frames")
        with fs.open_output_stream(f"{root}/dictionary.zdict") as file:
            file.write(dictionary)

        sort_keys = ["doc_id", xxhash64("text")]
        worker_serializer = PerWorker(
            self.spark,
            lambda payload: TokenIdSerializer(payload, end_id),
            tokenizer_json,
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        index = sorted_texts.mapInArrow(
            _make_frame_writer(self.folder, worker_serializer, dictionary),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.folder}/index")

        # One row per write task, so the unpartitioned window stays small.
        file_totals = (
            self.index().groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        file_offsets = file_totals.selectExpr(
            "file", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS file_start"
        )
        file_offsets.write.parquet(f"{self.folder}/files")
        metadata = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "id_type": serializer.id_type,
        }
        self._files.create_text(
            f"{self.folder}/store.json", json.dumps({**metadata, "end_id": end_id})
        )

    def index(self) -> DataFrame:
        """Return the frame location and token count of each document."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the stored documents as ``doc_id``, ``start`` (the global token offset) and ``packed_ids``.

        Token ids are little-endian unsigned 32-bit integers, which ``np.frombuffer`` can read without copying.
        ``where`` filters the index, so only matching frames are decompressed. Reading fails if the dictionary or a
        frame was modified after writing.
        """
        metadata = json.loads(self._files.read_text(f"{self.folder}/store.json"))
        fs, root = _resolve_filesystem(self.folder)
        with fs.open_input_file(f"{root}/dictionary.zdict") as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {self.folder} is not the one that the frames were written with."
            )

        files = self.spark.read.parquet(f"{self.folder}/files")
        # Each small index row expands to a whole frame, so base the partition count on files rather than bytes.
        entries = (
            self.index()
            .filter(where)
            .repartition(max(files.count(), 1), "file")
            .join(files, "file")
        )
        reader = _make_frame_reader(self.folder, dictionary, metadata["id_type"])
        return entries.sortWithinPartitions("file", "byte_offset").mapInArrow(
            reader, _DOCUMENTS_SCHEMA
        )


class TokenIdSerializer:
    """Serializes texts as little-endian token id arrays ending in ``end_id``, using 16 bits if every id fits."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            WordwiseEncoder(self._encode)
            if _supports_wordwise_encoding(json.loads(tokenizer_json))
            else None
        )
        self.id_type = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()

    def serialize(self, texts: pa.StringArray) -> list[bytes]:
        """Return the serialized token ids of each text."""
        if self._words:
            id_lists = self._words.encode(texts)
        else:
            id_lists = pa.array(
                self._encode(texts.cast(pa.binary()).to_pylist()), TOKEN_IDS_TYPE
            )
        ids, offsets = unpack_list_array(id_lists)
        ids = ids.astype(self.id_type)
        return [
            ids[start:end].tobytes() + self._end for start, end in pairwise(offsets)
        ]

    def _encode(self, texts: list[bytes]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
            batch = [
                text.decode() for text in texts[start : start + _TOKENIZER_BATCH_SIZE]
            ]
            yield from [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether ``WordwiseEncoder`` produces the same ids as encoding whole texts with this tokenizer."""
    required_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        config["normalizer"] is None
        and required_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in config["added_tokens"])
    )


def _sample_texts(texts: DataFrame, max_samples: int) -> pa.StringArray:
    """Return the prefixes of up to ``max_samples`` texts, sampled uniformly by hash."""
    row_hash = xxhash64("doc_id", "text")
    sampled = texts.filter(
        pmod(row_hash, lit(max(texts.count() // max_samples, 1))) == 0
    )
    prefixes = sampled.select(
        row_hash.alias("draw"), substring("text", 1, _SAMPLE_CHARS).alias("text")
    )
    return pa.array(
        [row.text for row in prefixes.orderBy("draw").take(max_samples)], pa.string()
    )


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there is too little training data."""
    content = b"".join(samples)
    if len(content) < _MIN_SAMPLE_BYTES or len(samples) < 16:
        return content[-max_bytes:]
    return zstandard.train_dictionary(
        min(max_bytes, len(content) // 8), samples, k=64, d=6
    ).as_bytes()


def _make_frame_writer(
    folder: str, serializer: PerWorker[TokenIdSerializer], dictionary: bytes
) -> Callable:
    """Build a ``mapInArrow`` function that writes a sorted partition to one frame file and yields its index rows."""

    def write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, ENCODING_SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        task_context, (fs, root) = TaskContext.get(), _resolve_filesystem(folder)
        filename = (
            f"{task_context.partitionId():08d}-{task_context.taskAttemptId()}.zst"
        )
        tokens_written = 0
        with fs.open_output_stream(
            f"{root}/frames/{filename}", compression=None
        ) as file:
            for batch in chain([first_slice], slices):
                id_arrays = serializer.get().serialize(batch["text"])
                frames = list(map(compressor.compress, id_arrays))
                n_bytes = np.array(list(map(len, frames)))
                n_tokens = (
                    np.array(list(map(len, id_arrays)))
                    // np.dtype(serializer.get().id_type).itemsize
                )
                entries = {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(filename, len(batch)),
                    "byte_offset": file.tell() + lengths_to_offsets(n_bytes)[:-1],
                    "n_bytes": n_bytes,
                    "token_offset": tokens_written + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                }
                file.write(b"".join(frames))
                tokens_written += n_tokens.sum()
                yield pa.record_batch(entries)

    return write_frames


def _make_frame_reader(folder: str, dictionary: bytes, id_type: str) -> Callable:
    """Build a ``mapInArrow`` function that reads and decompresses the frames for a partition of index rows."""

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        fs, root = _resolve_filesystem(folder)
        for filename, file_entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with fs.open_input_file(f"{root}/frames/{filename}") as file:
                # Coalesce nearby frames into a single range read.
                for _, range_entries in groupby(
                    file_entries, lambda entry: entry["token_offset"] // _IDS_PER_BATCH
                ):
                    entries = list(range_entries)
                    base = entries[0]["byte_offset"]
                    data = memoryview(
                        file.read_at(
                            entries[-1]["byte_offset"] + entries[-1]["n_bytes"] - base,
                            base,
                        )
                    )
                    frames = [
                        data[entry["byte_offset"] - base :][: entry["n_bytes"]]
                        for entry in entries
                    ]
                    id_arrays = [
                        np.frombuffer(decompress(frame), id_type) for frame in frames
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                [entry["doc_id"] for entry in entries], pa.int64()
                            ),
                            "start": [
                                entry["file_start"] + entry["token_offset"]
                                for entry in entries
                            ],
                            "packed_ids": [
                                ids.astype("<u4").tobytes() for ids in id_arrays
                            ],
                        }
                    )

    return read_frames


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path. Arrow needs URL escaping and ``s3://`` for ``s3a://``."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
