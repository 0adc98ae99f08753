from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from stemhouse.llm.bpe import decode, encode
from stemhouse.llm.merges import MergeTable
from stemhouse.llm.queries import TRAINING_TOKENIZER, WORD_TOKENIZER, token_round_trips
from stemhouse.llm.tables import read_table
from stemhouse.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from tests.compare import assert_same_rows, data_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text


def reference_tokenize(name: str, texts: list[str | None]) -> list[tuple[bytes, str]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    all_ids = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [
        (
            np.array(ids, TOKEN_ID_DTYPE).tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for ids in all_ids
    ]


def random_merges(seed: int) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Generate a BPE vocabulary and merges over two letters, with many ties and unreachable tokens."""
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return {token: i for i, token in enumerate(tokens)}, merges


@pytest.mark.parametrize("seed", range(12))
def test_encode_remerges_only_incorrect_proposals(seed, monkeypatch):
    vocabulary, merges = random_merges(seed)
    table = MergeTable(vocabulary, merges)
    reference_bpe = models.BPE(vocabulary, merges)
    words = [
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    ]
    letter_ids = np.array([vocabulary[letter] for word in words for letter in word])
    offsets = np.cumsum([0, *map(len, words)])
    expected = [[token.id for token in reference_bpe.tokenize(word)] for word in words]

    starts, proposed_ids = table.propose(letter_ids, offsets)
    proposals = [
        part.tolist()
        for part in np.split(proposed_ids, np.searchsorted(starts, offsets[1:-1]))
    ]
    merge_calls, original_merge = [], table.merge
    monkeypatch.setattr(
        table, "merge", lambda word: merge_calls.append(word) or original_merge(word)
    )
    tokens, token_offsets = table.encode(letter_ids, offsets)
    assert [part.tolist() for part in np.split(tokens, token_offsets[1:-1])] == expected
    assert len(merge_calls) == sum(
        proposal != expected_ids for proposal, expected_ids in zip(proposals, expected)
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, TRAINING_TOKENIZER])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rng = Random(1)
    fragments = [
        *" \t\n\r\x1c\x85\u00a0\u2028'sSdéİΣ\u0301à1²!.🌹",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        random_text(rng, 3000).replace(" ", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    path = tokenizer_file(name)
    round_tripped = decode(
        encode(make_documents(spark, enumerate(texts), "ids", "decoded"), path), path
    )
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(reference_tokenize(name, texts))
    ]
    assert_same_rows(round_tripped.select("doc_id", "ids", "decoded"), expected)


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame([(None,)], "ids binary")
    assert decode(df, tokenizer_file(WORD_TOKENIZER)).first().decoded == ""


def test_rejects_tokenizer_incompatible_with_whitespace_splitting(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="white space"):
        encode(make_documents(spark, []), path)


def test_token_round_trips_match_reference_tokenizer(spark):
    data_dir = data_folder("sf0.01")
    doc_ids, texts = zip(
        *read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    expected = [
        (
            doc_id,
            len(token_bytes) // 4,
            sha256(token_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (token_bytes, text) in zip(
            doc_ids, reference_tokenize(WORD_TOKENIZER, texts)
        )
    ]
    assert_same_rows(token_round_trips(spark, data_dir), expected)
