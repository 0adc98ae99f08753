"""Corpus tokenization with a segment cache that avoids re-encoding repeated words.

Token ids are stored as one binary value per text, in little-endian unsigned 32-bit integers: the
format that `numpy.frombuffer` and training data loaders read.
"""

import os
import struct
from collections.abc import Callable
from functools import partial
from itertools import batched, compress
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stemhouse.llm.batches import as_bytes, buffers_to_strings, strings_to_buffers
from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
TEXTS_PER_CALL = 256
WORDS_PER_CALL = 128
MAX_CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 120
# Synthetic text that covers every type of segment boundary.
PROBE_TEXT = " It's  12 o'clock.\n\n\tCafé   <|endoftext|> (été)\r\nand,so...end  "

# Lookup table of segment boundaries by byte pair: before ASCII whitespace, unless the first byte
# could also end a whitespace character, and between an ASCII letter and a period or comma.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
]
_IS_SEGMENT_BOUNDARY = np.zeros((256, 256), bool)
_IS_SEGMENT_BOUNDARY[:, list(b" \t\n\v\f\r")] = ~np.isin(
    np.arange(256), _WHITESPACE_LAST_BYTES
)[:, None]
_IS_SEGMENT_BOUNDARY[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate that a tokenizer supports per-segment encoding, then broadcast its JSON."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encode = make_library_encoder(tokenizer_json)
    if CachedSegmentEncoder(encode).encode(
        pa.array([PROBE_TEXT])
    ).to_pylist() != encode([PROBE_TEXT]):
        raise ValueError(
            f"{path} makes tokens across the white space that follows a word"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def make_library_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """Return a `tokenizers` encoder that adds no special tokens, truncation or padding."""
    return partial(_encode_texts, _load_tokenizer(tokenizer_json))


def make_segment_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """Like `make_library_encoder`, but for many short segments, where per-text overhead dominates.

    Segments made of a space followed by letters are concatenated for encoding, and their ids are
    split again by token byte length. Tokenizers that are not byte-level encode each segment
    separately.
    """
    tokenizer = _load_tokenizer(tokenizer_json)
    encode = partial(_encode_texts, tokenizer)
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    is_byte_level = token_lengths[
        np.frombuffer(*encode([PROBE_TEXT]), TOKEN_ID_DTYPE)
    ].sum() == len(PROBE_TEXT.encode())
    if tokenizer.normalizer is not None or not is_byte_level:
        return encode

    def encode_words(words: list[str]) -> list[bytes]:
        encoded_batches = (
            encode(["".join(batch)])[0] for batch in batched(words, WORDS_PER_CALL)
        )
        ids = np.frombuffer(b"".join(encoded_batches), TOKEN_ID_DTYPE)
        _, offsets = strings_to_buffers(pa.array(words, pa.string()))
        return as_bytes(
            pack_ids(
                ids, np.cumsum(token_lengths[ids]).searchsorted(offsets, side="right")
            )
        )

    def encode_segments(segments: list[str]) -> list[bytes]:
        word_mask = [
            segment[:1] == " " and segment[1:].isalpha() for segment in segments
        ]
        encoded_words = iter(encode_words(list(compress(segments, word_mask))))
        encoded_others = iter(
            encode(
                [
                    segment
                    for segment, is_word in zip(segments, word_mask)
                    if not is_word
                ]
            )
        )
        return [
            next(encoded_words if is_word else encoded_others) for is_word in word_mask
        ]

    return encode_segments


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    # Small batches limit the number of large Encoding objects and keep them in the CPU cache.
    return [
        struct.pack(f"<{len(encoding)}I", *encoding.ids)
        for batch in batched(texts, TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    return buffers_to_strings(
        ids.astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    )


class CachedSegmentEncoder:
    """Encodes texts by segment: a word with its leading whitespace, or its trailing punctuation.

    Most segments repeat, so only cache misses are passed to `encode_segments`. Frequent segments
    tend to appear early, so a cache that exceeds `max_bytes` retains its oldest two thirds.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[str]], list[bytes]],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_segments = encode_segments
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._size = self._kept_size = self._kept_count = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(texts)
        candidates = np.flatnonzero(data <= ord("."))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            candidates[_IS_SEGMENT_BOUNDARY[data[candidates - 1], data[candidates]]]
        ] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = (
            buffers_to_strings(data, boundaries).view(pa.string()).dictionary_encode()
        )
        encoded = pa.array(self._look_up(segments.dictionary), pa.binary()).take(
            segments.indices
        )
        ids, id_offsets = strings_to_buffers(encoded)
        return buffers_to_strings(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, distinct_segments: pa.Array) -> list[bytes]:
        if 3 * self._size <= 2 * self._max_bytes:
            self._kept_count, self._kept_size = len(self._known), self._size
        elif self._size > self._max_bytes:
            for _ in range(len(self._known) - self._kept_count):
                self._known.popitem()
            self._size = self._kept_size
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, segments))
        if miss_indices := [i for i, ids in enumerate(results) if ids is None]:
            uncached = [segments[i] for i in miss_indices]
            encoded = self._encode_segments(uncached)
            self._known.update(zip(uncached, encoded))
            self._size += sum(map(len, uncached + encoded)) + CACHE_ENTRY_BYTES * len(
                uncached
            )
            for i, ids in zip(miss_indices, encoded):
                results[i] = ids
        return results
