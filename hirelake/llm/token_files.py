"""Store token ids in flat binary files that a training job can memory-map.

A corpus is a folder of shards which, read in order, hold all documents by ascending ``doc_id``:

- ``<stem>.tokens``: the concatenated token ids, as little-endian unsigned 16-bit integers, or
  32-bit if the vocabulary requires it;
- ``<stem>.offsets``: little-endian unsigned 64-bit integers giving the index of each document's
  first token in that file, followed by the total token count;
- ``<stem>.documents``: the ``doc_id`` of each document, in an Arrow file;
- ``manifest``: a Parquet table with each shard's ``stem``, ``dtype`` and counts, plus
  ``token_base`` and ``document_base``, the cumulative counts of the preceding shards.

Executors write the shards. Each task attempt uses a unique stem, and the manifest lists only
completed attempts, so failed or duplicate attempts cannot corrupt the corpus.
"""

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from hirelake.llm.batches import (
    to_binary_array,
    flat,
    item_lengths,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    text_slices,
    sanitize_text,
)
from hirelake.llm.pretokens import encode_by_pretoken, pretoken_classes
from hirelake.llm.removal import text_key
from hirelake.storage import files

SHARD_BYTES = 128 << 20

_SHARD_SCHEMA = (
    "shard int, stem string, dtype string, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_BATCH = 1 << 14


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    literal_specials: bool = True,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the shards and return the manifest.

    Each shard covers about ``shard_bytes`` of text. With ``literal_specials``, special token
    strings are encoded as ordinary text, so they cannot terminate a document early.

    A null or empty text produces only ``end_id``. Null ids sort last, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Empty input produces an empty manifest.
    Other columns are ignored. Fails if the folder already exists.
    """
    spark = documents.sparkSession
    files.create_folder(spark, folder)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    classes = (
        pretoken_classes()
        if _supports_pretoken_encoding(tokenizer, literal_specials)
        else None
    )
    encode = partial(_encode, tokenizer.to_str(), literal_specials, classes)

    parallelism = spark.sparkContext.defaultParallelism
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 1
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key"]
    shards = (
        documents.select("doc_id", text_key().alias("text_key"), "text")
        .repartitionByRange(
            parallelism * math.ceil(total_bytes / shard_bytes / parallelism), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(
            partial(
                _write_shard, files.qualify_path(spark, folder), encode, end_id, dtype
            ),
            _SHARD_SCHEMA,
        )
    )
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        "document_base": F.zeroifnull(F.sum("n_documents").over(preceding_window)),
        "token_base": F.zeroifnull(F.sum("n_tokens").over(preceding_window)),
    }
    shards.withColumns(base_offsets).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``packed``, a binary of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    ids_type = "binary" if packed else "array<bigint>"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read, files.qualify_path(spark, folder), packed),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _supports_pretoken_encoding(tokenizer: Tokenizer, literal_specials: bool) -> bool:
    """Return whether encoding byte-level pre-tokens separately matches encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(token.special and literal_specials for token in added_tokens)
    )


def _encode(
    definition: str,
    literal_specials: bool,
    classes: np.ndarray | None,
    texts: Iterator[pa.Array],
) -> Iterator[pa.ListArray]:
    # Spark already runs one task per core, so the tokenizer needs no threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = literal_specials
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(strings: pa.Array) -> pa.ListArray:
        py_strings = strings.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                py_strings, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets(item_lengths(ids)),
        )

    def encode(strings: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            map(encode_batch, text_slices([strings], _TEXT_BYTES_PER_BATCH))
        )

    if classes is None:
        return map(encode, text_slices(texts))
    return encode_by_pretoken(texts, classes, encode)


def _write_shard(
    folder: str,
    encode: partial,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    stem = f"shard-{shard_id:06d}-{uuid4().hex[:12]}"
    filesystem, path = _resolve_filesystem(f"{folder}/{stem}")
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}.documents") as documents_file,
        pa.ipc.new_file(
            documents_file, first_batch.select(["doc_id"]).schema
        ) as doc_id_writer,
    ):

        def write_ids_and_yield_texts() -> Iterator[pa.Array]:
            for batch in chain([first_batch], batches):
                doc_id_writer.write(batch.select(["doc_id"]))
                yield batch["text"]

        offsets_file.write(np.zeros(1, "<u8"))
        for ids, batch_offsets in map(flat, encode(write_ids_and_yield_texts())):
            tokens_file.write(np.insert(ids.astype(dtype), batch_offsets[1:], end_id))
            end_offsets = (
                n_tokens + batch_offsets[1:] + np.arange(1, len(batch_offsets))
            )
            offsets_file.write(end_offsets.astype("<u8"))
            n_documents, n_tokens = n_documents + len(end_offsets), int(end_offsets[-1])
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "stem": [stem],
            "dtype": [dtype],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['stem']}"
        dtype = np.dtype(shard["dtype"])
        with (
            _open(f"{stem}.tokens") as tokens_file,
            _open(f"{stem}.offsets") as offsets_file,
            _open(f"{stem}.documents") as documents_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
            doc_ids = (
                pa.ipc.open_file(documents_file).read_all()["doc_id"].combine_chunks()
            )
            actual_counts = (len(offsets) - 1, tokens_file.size() / dtype.itemsize)
            if actual_counts != (shard["n_documents"], shard["n_tokens"]):
                raise OSError(f"{stem} does not have the size that the manifest states")
            for rows in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                batch_offsets = offsets[rows.start : rows.stop + 1]
                relative_offsets = batch_offsets - batch_offsets[0]
                tokens_file.seek(int(batch_offsets[0]) * dtype.itemsize)
                ids = np.frombuffer(
                    tokens_file.read_buffer(int(relative_offsets[-1]) * dtype.itemsize),
                    dtype,
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows].cast(pa.int64()),
                        "start": shard["token_base"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": (
                            to_binary_array(
                                ids.astype("<u4").view(np.uint8), 4 * relative_offsets
                            )
                            if packed
                            else to_list_array(ids.astype(np.int64), relative_offsets)
                        ),
                    }
                )


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a file on any other filesystem for range reads."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
