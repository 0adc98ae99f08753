from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stemhouse.llm.tokens import (
    CachedSegmentEncoder,
    make_library_encoder,
    make_segment_encoder,
    tokenizer_file,
)

# Synthetic fragments that exercise every kind of boundary around a plain word.
FRAGMENTS = (
    " a",
    " word",
    " été",
    " 漢字",
    "'s",
    " ",
    "\n",
    "\u00a0",
    ".",
    "12",
    "<|endoftext|>",
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return make_segment_encoder(tokenizer_json), make_library_encoder(tokenizer_json)


@settings(max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["", "12", " only words here"])
@example(texts=["".join(f" {'ñx' * length}" for length in range(1, 300))])
def test_segment_encoding_matches_full_text_encoding(encoders, texts):
    segment_encoder, library_encoder = encoders
    assert CachedSegmentEncoder(segment_encoder).encode(
        pa.array(texts)
    ).to_pylist() == library_encoder(texts)


def test_full_cache_keeps_earliest_segments_and_evicts_the_rest():
    calls = []

    def fake_encode(segments):
        calls.append(segments)
        return [segment.encode() for segment in segments]

    encoder = CachedSegmentEncoder(fake_encode, max_bytes=500)
    for text in (" a b", " c d e f", " a b c"):
        assert encoder.encode(pa.array([text])).to_pylist() == [text.encode()]
    assert calls == [[" a", " b"], [" c", " d", " e", " f"], [" c"]]
