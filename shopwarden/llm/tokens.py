"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwarden.llm.batches import (
    TokenizedTexts,
    map_chunks,
    lengths_to_offsets,
    positions_within_runs,
)

ID_BYTES = 4

_CHUNK_BYTES = 6 << 20
_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_BYTES = 96 << 20
_WORDS_PER_CALL = 256

# Synthetic input that detects whether a tokenizer treats whitespace as anything more than a word delimiter.
_WHITESPACE_TEST_TEXT = " It's  2 p.m.,\tisn't it ?\r\n\n(été) ́ 12 34\x0b'll\x0cend "


class TextEncoder:
    """A tokenizer wrapper that caches per-word encodings if the tokenizer treats whitespace only as a delimiter.

    A broadcast instance outlives a task, so each worker reuses its size-limited cache across tasks.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark schedules other tasks on the remaining cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        full_text_ids, *per_word_ids = self._encode_whole(
            pa.array([_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()])
        ).to_pylist()
        multiword_tokens = [
            token
            for token in self._tokenizer.get_added_tokens_decoder().values()
            if " " in token.content
        ]
        return full_text_ids == list(chain(*per_word_ids)) and not multiword_tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._ignores_spacing:
            ids = self._encode_whole(texts)
            return ids.flatten().to_numpy(), lengths_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = TokenizedTexts.of(texts)
        ids = self._look_up(words.vocabulary).take(words.ids)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[words.offsets],
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [
            np.array(encode(text.as_py(), add_special_tokens=False).ids, np.uint32)
            for text in texts
        ]
        return pa.array(ids, self._ids.type)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        ids = pa.concat_arrays([self._ids, *self._encode_words(new_words)])
        if (
            len(ids) <= _MAX_CACHED_WORDS
            and ids.nbytes + self._words.nbytes <= _MAX_CACHED_BYTES
        ):
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each full `text` without special tokens, append `end_id`, and split into pieces of up to `max_tokens`.

    `tokenizer_file` is a local `tokenizers` JSON file; it only needs to exist on the driver.
    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids`, packed
    as little-endian uint32. Only a document's last piece can be shorter than `max_tokens`.

    A null or empty text produces one piece containing only `end_id`. Rows are processed independently, even if
    `doc_id` is null or duplicated. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            n_pieces = -(-token_counts // max_tokens)
            row_idx = np.repeat(np.arange(len(token_counts)), n_pieces)
            piece_idx = positions_within_runs(n_pieces)
            lengths = np.minimum(
                max_tokens, token_counts[row_idx] - piece_idx * max_tokens
            )
            buffers = [
                None,
                pa.py_buffer((ID_BYTES * lengths_to_offsets(lengths)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        docs.select(F.col("doc_id").cast("long"), "text"),
        tokenize_batches,
        schema,
        size=_CHUNK_BYTES,
    )
