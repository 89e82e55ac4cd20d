"""Test the tokenization automaton against naive BPE merging and the `tokenizers` library. All texts are synthetic."""

from __future__ import annotations

import json
import os
import random
import string
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shopwarden.llm.automaton import MergeAutomaton
from shopwarden.llm.bpe import BpeCodec, decode_ids, encode_texts
from shopwarden.llm.queries import TOKENIZER_NAME, token_digests
from tests.llm.support import documents, sha256_hex, with_clashing_columns
from tests.support import columns, get_executed_plan, collect_by_key, tuples

TOKENIZER_FILES = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in (TOKENIZER_NAME, "byte_bpe_50k.json")
]
get_codec = cache(BpeCodec)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        pack_token_ids(ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def apply_merges_naive(tokens: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        output = []
        for token in tokens:
            output[-1:] = (
                [merged]
                if output[-1:] == [left] and token == right
                else [*output[-1:], token]
            )
        tokens = output
    return tokens


def test_automaton_encoding_and_acceptance_match_naive_bpe():
    rng = random.Random(0)
    for _ in range(40):
        vocab, merges = [[0], [1]], []
        while len(merges) < 12:
            left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in "lr")
            if vocab[left] + vocab[right] not in vocab:
                merges.append((left, right, len(vocab)))
                vocab.append(vocab[left] + vocab[right])
        automaton = MergeAutomaton([0, 1], merges)
        for word in [
            rng.choices([0, 1], [rng.random(), 0.3], k=length) for length in range(60)
        ]:
            assert automaton.encode(word) == apply_merges_naive(word, merges)
        for tokens in map(list, product(range(len(vocab)), repeat=3)):
            word = [symbol for token in tokens for symbol in vocab[token]]
            assert automaton.accepts(tokens) == (
                apply_merges_naive(word, merges) == tokens
            )


@pytest.mark.parametrize("file", TOKENIZER_FILES, ids=os.path.basename)
def test_edge_case_round_trips_match_reference_tokenizer(spark, file):
    rng = random.Random(0)
    fragments = [
        *"aAeé'sS1½ \t\n\x00\x1c\x85\xa0́ 　İΣẞ日😀.<",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ]
    fragments += ["<|ENDOFTEXT|>", "'ll", "the", "ing", "\r\n"]
    texts = [
        None,
        "",
        " ",
        "a" * 100_001,
        "".join(rng.choices(string.ascii_lowercase, k=100_000)),
        "so on " * 50_000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(20)) for _ in range(300)
    ]
    rows = [*enumerate(texts), *[(None, "a repeated row")] * 2]
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, rows)), get_codec(file), and_back=True
    )
    tokenizer = Tokenizer.from_file(file)
    assert tuples(encoded_df) == [
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    ]
    assert tuples(decode_ids(encoded_df, get_codec(file))) == tuples(
        encoded_df, "doc_id", "decoded"
    )


def test_byte_level_round_trip_is_lossless(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    codec = get_codec(TOKENIZER_FILES[1])
    assert tuples(decode_ids(encode_texts(docs_df, codec), codec)) == tuples(
        docs_df, "doc_id", "text"
    )


def test_token_digests_match_reference_tokenizer(spark, medium_data):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    expected = {}
    for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        n_tokens, ids, decoded = reference_round_trip(tokenizer, doc["text"])
        expected[doc["doc_id"]] = (n_tokens, sha256_hex(ids), sha256_hex(decoded))
    digests_df = token_digests(spark, medium_data)
    assert (
        collect_by_key(digests_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
    assert "Exchange" not in get_executed_plan(digests_df)


def test_decodes_malformed_ids_and_empty_input(spark):
    codec = get_codec(TOKENIZER_FILES[0])
    ids_df = columns(
        spark,
        doc_id=[1, 2, 3, 4],
        ids=[
            None,
            b"",
            pack_token_ids([0, 2**32 - 1, 49407]),
            pack_token_ids([1]) + b"x",
        ],
    )
    decoded_df = decode_ids(with_clashing_columns(ids_df).coalesce(1), codec)
    assert tuples(decoded_df) == [(1, ""), (2, ""), (3, "! <|endoftext|>"), (4, '"')]
    assert tuples(decode_ids(encode_texts(documents(spark, []), codec), codec)) == []


def test_rejects_out_of_order_merges_and_dropout(tmp_path):
    with pytest.raises(ValueError, match="earlier ones"):
        MergeAutomaton([0, 1], [(2, 0, 3), (0, 1, 2)])
    config = json.loads(Path(TOKENIZER_FILES[0]).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(tmp_path / "random.json")
