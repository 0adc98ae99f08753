"""Encode and decode documents with a byte-level BPE vocabulary in tokenizers' JSON format.

The file's normalizer and pre-tokenizer split text into words; `merges` turns words into tokens.
The ids match the library's with `add_special_tokens=False`, and decoding keeps special tokens.

Rows are independent, so no shuffle is needed. All rows and other columns are preserved, and output
columns overwrite existing columns of the same name. Null text or ids are treated as empty.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stemhouse.llm.batches import (
    as_bytes,
    chunk_slices,
    strings_to_buffers,
    iter_text_chunks,
)
from stemhouse.llm.columns import with_struct_fields
from stemhouse.llm.merges import NONE, MergeTable
from stemhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    CachedSegmentEncoder,
    pack_ids,
    broadcast_tokenizer,
)
from stemhouse.session import register_module_by_value

register_module_by_value(__name__)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the token `ids` of each full `text`, packed as little-endian unsigned 32-bit integers."""
    tokenizer_json = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(tokenizer_json.value).encode, iter_text_chunks(batches))

    return documents.withColumn("ids", encode_batches("text"))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the `decoded` text of each row's `ids`. Out-of-vocabulary ids are an error."""
    tokenizer_json = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(tokenizer_json.value)
        for ids in batches:
            yield from (
                codec.decode(ids[chunk].fill_null(b"")) for chunk in chunk_slices(ids)
            )

    return df.withColumn("decoded", decode_batches("ids"))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode in a single pass, to inspect how a tokenizer handles a corpus."""
    tokenizer_json = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @arrow_udf("ids binary, decoded string")
    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(tokenizer_json.value)
        for ids in map(codec.encode, iter_text_chunks(batches)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(documents, round_trip_batches("text"))


class Codec:
    """Per-task BPE encoder and decoder for chunks of texts."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._model = model = config["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"the model must be BPE without {', '.join(unsupported)}")
        match_options = ("normalized", "lstrip", "rstrip", "single_word")
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        ):
            raise ValueError("added tokens must match exactly as they are written")

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_pattern or '(?!)'})").split
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._pre_tokenize = pipeline.pre_tokenizer.pre_tokenize_str
        self._decoder = pipeline.decoder
        self._inner_letters = self._letter_ids("")
        self._final_letters = self._letter_ids(model["end_of_word_suffix"] or "")
        self.encode = CachedSegmentEncoder(self._encode_segments).encode

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(packed_ids)
        tokens = pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize,
            self._tokens.take(data.view(TOKEN_ID_DTYPE)),
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    @cached_property
    def _merges(self) -> MergeTable:
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in self._model["merges"]
        )
        return MergeTable(self._model["vocab"] | self._added, list(pairs))

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {
            token_id: token
            for token, token_id in (self._model["vocab"] | self._added).items()
        }
        return pa.array([by_id.get(token_id) for token_id in range(max(by_id) + 1)])

    def _letter_ids(self, suffix: str) -> np.ndarray:
        """Build a lookup from code point to token id for the 256-character byte-level alphabet."""
        code_points = list(map(ord, ByteLevel.alphabet()))
        ids = np.full(max(code_points) + 1, NONE)
        ids[code_points] = [
            self._model["vocab"][chr(point) + suffix] for point in code_points
        ]
        return ids

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        words: list[str] = []
        added_ids: dict[int, int] = {}
        segment_offsets = [0]
        for segment in segments:
            for part_no, part in enumerate(self._split_at_added(segment)):
                if part_no % 2:
                    # Use a one-character placeholder for an added token; its id is set below.
                    added_ids[len(words)] = self._added[part]
                    words.append("!")
                else:
                    words += [
                        word for word, _ in self._pre_tokenize(self._normalize(part))
                    ]
            segment_offsets.append(len(words))

        offsets = np.cumsum([0, *map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbol_ids = self._inner_letters[code_points]
        symbol_ids[offsets[1:] - 1] = self._final_letters[code_points[offsets[1:] - 1]]
        symbol_ids[offsets[list(added_ids)]] = list(added_ids.values())
        if (symbol_ids == NONE).any():
            raise ValueError("the tokenizer is not byte-level")
        tokens, word_offsets = self._merges.encode(symbol_ids, offsets)
        return as_bytes(pack_ids(tokens, word_offsets[segment_offsets]))
