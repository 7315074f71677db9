"""Tokenize documents into chunks of token ids using a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from settlebook.llm.columns import text_or_empty

TOKEN_DTYPE = np.dtype("<u4")

# Byte-level pre-tokenizer regex, applied before BPE merges. Consuming whitespace in blocks of 256
# does not change the matches, but avoids a regex stack overflow on megabytes of whitespace.
_PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Encoding uses about ten times as much memory as the input text.
_MAX_BATCH_BYTES = 1_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which also serve as token ids, and special token ids."""

    ranks: dict[bytes, int]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file. Executors do not need the file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    is_plain = (
        not spec["normalizer"]
        and not pre_tokenizer.get("add_prefix_space")
        and pre_tokenizer.get("use_regex", True)
    )
    if not (
        is_plain and pre_tokenizer.get("type") == "ByteLevel" and "merges" in model
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"The ids of {path} are not in the order of its merges")

    # The file stores printable bytes as is and maps the rest to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    codepoint_to_byte = dict(enumerate(non_printable, 256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return Vocabulary(ranks, special_tokens)


class BatchEncoder:
    """Tokenizes a batch of texts, encoding each distinct word only once.

    A space followed by a non-whitespace character always starts a new token. Texts can therefore
    be split before such spaces, and the words encoded in any order, without changing the token ids.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._bpe = tiktoken.Encoding(
            "corpus",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=vocabulary.special,
        )
        special_tokens = {
            token.encode(): rank for token, rank in vocabulary.special.items()
        }
        token_to_id = vocabulary.ranks | special_tokens
        self._token_bytes = np.zeros(self._bpe.n_vocab, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
        ] = False

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & self._begins_word[
            data[1:]
        ]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = _to_bytes_and_offsets(
            self._encode_words(words.dictionary).take(words.indices)
        )
        text_ends = (
            word_offsets[np.searchsorted(boundaries, text_offsets[1:-1])]
            // TOKEN_DTYPE.itemsize
        )
        return np.split(ids.view(TOKEN_DTYPE), text_ends)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Words joined at safe boundaries are encoded in one call."""
        data, offsets = _to_bytes_and_offsets(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        is_safe_boundary = (data[starts] == 0x20) & self._begins_word[second_bytes]
        runs = np.split(data, starts[~is_safe_boundary])
        ids = np.concatenate([self._encode_run(run.tobytes().decode()) for run in runs])
        token_ends = np.cumsum(self._token_bytes[ids])
        return _to_binary_array(
            ids, np.searchsorted(token_ends, offsets, "right") * TOKEN_DTYPE.itemsize
        )

    def _encode_run(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype(
            TOKEN_DTYPE, copy=False
        )


def token_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian 32-bit integers). A document is split only if it exceeds the limit, and
    only its first chunk may be partial. Null or empty text yields just ``end_id``. Special token
    strings in the text are encoded as special tokens. Duplicate rows are not removed, and other
    columns are ignored.
    """
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    end_token = np.array([end_id], TOKEN_DTYPE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _slice_batches(batches):
            encoder = encoder or BatchEncoder(Vocabulary(**vocab_broadcast.value))
            chunks = [
                (row_index, *chunk)
                for row_index, ids in enumerate(encoder.encode(batch["text"]))
                for chunk in _split_into_pieces(
                    np.concatenate([ids, end_token]), max_tokens
                )
            ]
            row_indices, *values = zip(*chunks)
            columns = map(
                pa.array, values, (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            )
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [batch["doc_id"].take(list(row_indices)), *columns], names=names
            )

    texts_df = docs_df.select(
        docs_df["doc_id"].cast("long"), text_or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size at the encoder's limit for actions run within this context.

    Spark's default batches reach 64 MB, and each task holds several copies outside the JVM heap.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, previous_limit)


def _split_into_pieces(
    ids: np.ndarray, max_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    first_end = len(ids) % max_tokens or max_tokens
    for chunk_index, end in enumerate(range(first_end, len(ids) + 1, max_tokens)):
        start = max(end - max_tokens, 0)
        yield chunk_index, start, end - start, ids[start:end].tobytes()


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries by text size to limit memory use per task."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _MAX_BATCH_BYTES
        )
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their start offsets, plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
