"""Byte-pair encoding and decoding of whole texts with a tokenization automaton.

The tokenizer file's normalizer and pre-tokenizer split a text into words. An automaton compiled from its merges
encodes each word, and decoding maps the token IDs back to their strings.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwarden.llm.automaton import MergeAutomaton
from shopwarden.llm.batches import (
    TokenizedTexts,
    map_chunks,
    lengths_to_offsets,
    iter_chunk_slices,
)
from shopwarden.llm.tokens import ID_BYTES
from shopwarden.session import add_package_to_worker_path

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 48

# Synthetic text for detecting whether a tokenizer treats whitespace as anything more than a word delimiter.
_WHITESPACE_TEST_TEXT = " It's  2 p.m.,\tisn't it ?\r\n\n(été) 12 34\x0b'll\x0cend "


class BpeCodec:
    """A BPE tokenizer compiled from a local `tokenizers` JSON file. Executors do not need access to the file.

    Truncation, padding and post-processing are not applied. Options the automaton cannot express raise `ValueError`.
    """

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config.get("added_tokens") or []
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if token[option]
        ]
        unsupported += [
            "normalized"
            for token in added_tokens
            if token["normalized"] and config.get("normalizer")
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"not a plain BPE tokenizer: {', '.join(unsupported) or model['type']}"
            )

        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._symbols = {
            token: token_id
            for token, token_id in vocabulary.items()
            if token[1:] in ("", self._word_end)
        }
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = MergeAutomaton(list(self._symbols.values()), merges)

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self._labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._rules = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self._by_spelling: dict[str, bytes] = {}
        self._by_word: dict[str, bytes] = {}

    @cached_property
    def _splitter(self) -> Tokenizer:
        """The tokenizer without its vocabulary and merges."""
        return Tokenizer.from_str(self._rules)

    def _split(self, text: str) -> list[str]:
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    @cached_property
    def _ignores_spacing(self) -> bool:
        presplit_words = [
            word
            for raw_word in _WHITESPACE_TEST_TEXT.split()
            for word in self._split(raw_word)
        ]
        return self._split(_WHITESPACE_TEST_TEXT) == presplit_words and not re.search(
            r"\s", "".join(self._added)
        )

    def _encode_word(self, word: str) -> bytes:
        symbols = [*word[:-1], word[-1:] + self._word_end]
        ids = self.automaton.encode(
            [self._symbols[symbol] for symbol in symbols if symbol in self._symbols]
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_text(self, text: str) -> bytes:
        parts = []
        for index, segment in enumerate(self._at_added.split(text)):
            if index % 2:
                parts.append(struct.pack("<I", self._added[segment]))
            elif segment:
                parts += _encode_with_cache(
                    self._by_word, self._encode_word, self._split(segment)
                )
        return b"".join(parts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs, packed as little-endian uint32."""
        if not self._ignores_spacing:
            return pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], pa.binary()
            )
        words = TokenizedTexts.of(texts)
        ids = _encode_with_cache(
            self._by_spelling,
            self._encode_text,
            words.vocabulary.to_numpy(zero_copy_only=False),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, pa.array(ids, pa.binary()).take(words.ids)
            ),
            b"",
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's token IDs with the tokenizer's decoder, or join the tokens with spaces if it has none."""
        ids = np.frombuffer(b"".join(encoded.to_pylist()), "<u4")
        tokens = self._labels.take(np.minimum(ids, len(self._labels) - 1))
        offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() // ID_BYTES)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._splitter.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [
                self._splitter.decoder.decode(token_list.as_py())
                for token_list in token_lists
            ],
            pa.string(),
        )


def _encode_with_cache(
    cache: dict[str, bytes], encode: Callable[[str], bytes], words: Iterable[str]
) -> list[bytes]:
    """Encode each word, caching a bounded number of short words for the lifetime of the worker."""

    def encode_and_cache(word: str) -> bytes:
        ids = encode(word)
        if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            cache[word] = ids
        return ids

    return [cache.get(word) or encode_and_cache(word) for word in words]


def encode_texts(
    docs_df: DataFrame, codec: BpeCodec, *, and_back: bool = False
) -> DataFrame:
    """Encode each `text` in full. Special tokens are not added, but any that appear in the text map to their IDs.

    Returns `doc_id`, `n_tokens` and `ids` (packed little-endian uint32) for each row. With `and_back`, also returns
    the `decoded` column that `decode_ids` would produce, avoiding a second round trip to the Python worker.

    No shuffle is needed, and the broadcast size depends only on the tokenizer. A null or empty text has no tokens.
    Runtime is linear in text and word length. When a merge matches overlapping pairs, the leftmost is merged. Each
    input row produces one output row, even if its `doc_id` is null or duplicated. Other columns are ignored, and
    empty input returns no rows.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = broadcast_codec.value.encode(batch["text"])
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            result = {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            yield pa.RecordBatch.from_pydict(
                result
                | ({"decoded": broadcast_codec.value.decode(ids)} if and_back else {})
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if and_back else ""
    )
    return map_chunks(
        docs_df.select(F.col("doc_id").cast("long"), "text"), encode_batches, schema
    )


def decode_ids(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode each row's `ids` to text, returning `doc_id` and `decoded`. Special tokens are kept in the output.

    Null or empty `ids` decode to an empty string. Unknown token IDs are skipped, as are trailing bytes after the
    last complete ID. Each row, including duplicates, is decoded independently and without truncation. Other columns
    are ignored, and empty input returns no rows.
    """
    add_package_to_worker_path(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["ids"])
        ):
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": chunk["doc_id"],
                    "decoded": broadcast_codec.value.decode(chunk["ids"]),
                }
            )

    ids = F.coalesce(F.col("ids").cast("binary"), F.lit(b""))
    complete_ids = ids.substr(F.lit(1), F.length(ids) - F.length(ids) % ID_BYTES)
    df = df.select(F.col("doc_id").cast("long"), complete_ids.alias("ids"))
    return df.mapInArrow(decode_batches, "doc_id long, decoded string")
