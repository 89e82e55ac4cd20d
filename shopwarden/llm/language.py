"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014) counts the character n-grams, up to a
maximum length, that occur in both texts, normalized so that self-similarity is 1. A one-vs-rest regression is
fitted for each language using the Nystroem approximation over a set of landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwarden.llm.batches import map_chunks, apply_text_udf
from shopwarden.llm.frames import pack_row, staged, unpack_row

UNDETERMINED_LANGUAGE = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_MATRIX_CELLS = 1 << 22
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to `longest` into 2^`bits` features."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a boolean n-gram presence matrix for each batch of texts, with one row per text."""
        batch_size = max(1, _MAX_MATRIX_CELLS >> self.bits)
        for start in range(0, len(texts), batch_size):
            batch = pc.utf8_lower(texts[start : start + batch_size]).to_pylist()
            features = np.zeros((len(batch), 1 << self.bits), bool)
            for row, text in zip(features, batch, strict=True):
                code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(self.longest):
                    hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_FACTOR
                    row[hashes >> np.uint32(32 - self.bits)] = True
            yield features


def _normalized_matmul(features: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalized rows of a presence matrix by `matrix`."""
    counts = np.array([np.count_nonzero(row) for row in features])
    return (features.astype(matrix.dtype) @ matrix) / np.sqrt(counts)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Landmark coefficients are expanded to n-gram weights to save a matrix product per text."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scores = np.vstack(
            [
                _normalized_matmul(features, self.weights)
                for features in self.spectrum.presence(texts)
            ]
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        language = pc.if_else(
            has_letter,
            pa.array(self.languages).take(scores.argmax(axis=1)),
            UNDETERMINED_LANGUAGE,
        )
        score = pc.if_else(has_letter, scores.max(axis=1).clip(0, 1).round(6), 0.0)
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def _sample_examples(
    labeled_df: DataFrame, per_language: int, max_languages: int
) -> DataFrame:
    """Return a hash-based sample of each language's distinct texts, with a 1-based `rank`."""
    valid_df = labeled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64("text"))
    hashes_df = staged(valid_df.select("lang", "draw").distinct())
    counts_df = staged(hashes_df.groupBy("lang").agg(F.count("*").alias("texts")))
    if counts_df.count() > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; check the labels, or raise max_languages"
        )
    # Hashes are uniform, so a language's text count gives a cutoff for its smallest hashes. Only rank those below it.
    below_cutoff = F.col("draw") / 2.0**64 + 0.5 <= (2 * per_language + 50) / F.col(
        "texts"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    hashes_df = (
        hashes_df.join(F.broadcast(counts_df), "lang")
        .filter(below_cutoff)
        .withColumn("rank", rank)
    )
    hashes_df = hashes_df.filter(F.col("rank") <= per_language)
    return staged(
        valid_df.join(F.broadcast(hashes_df), ["lang", "draw"])
        .select("lang", "rank", "text")
        .distinct()
    )


def _select_landmarks(
    examples_df: DataFrame, spectrum: NgramHasher, per_language: int
) -> np.ndarray:
    """Return bit-packed presence vectors for the first `per_language` examples of each language."""

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(row).tobytes()
                for features in spectrum.presence(texts)
                for row in features
            ]
        )

    landmarks_df = examples_df.filter(F.col("rank") <= per_language)
    rows = landmarks_df.select(
        apply_text_udf(examples_df.sparkSession, pack_features, "binary", "text")
    ).collect()
    return np.array([np.frombuffer(bits, np.uint8) for (bits,) in sorted(rows)])


def fit_language_model(
    labeled_df: DataFrame,
    *,
    spectrum: NgramHasher = NgramHasher(),
    examples_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `examples_per_language` distinct texts per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model always predicts `und`.
    Raises `ValueError` if there are more than `max_languages` languages. When increasing that limit, also
    increase `landmarks` and `spectrum.bits`.
    """
    examples_df = _sample_examples(labeled_df, examples_per_language, max_languages)
    languages = sorted(
        row.lang
        for row in examples_df.filter(F.col("rank") == 1).select("lang").collect()
    )
    if not languages:
        return LanguageModel(
            spectrum, [UNDETERMINED_LANGUAGE], np.zeros((1 << spectrum.bits, 1))
        )
    landmark_bits = _select_landmarks(
        examples_df, spectrum, max(1, landmarks // len(languages))
    )
    scales = 1 / np.sqrt(np.bitwise_count(landmark_bits).sum(axis=1))

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulate K'[K Y] over a partition, where K is the example-landmark kernel and Y the one-hot labels."""
        basis = np.unpackbits(landmark_bits, axis=1).T.astype(np.float32)
        total = np.zeros((len(landmark_bits), len(landmark_bits) + len(languages)))
        for batch in batches:
            kernel = (
                np.vstack(
                    [
                        _normalized_matmul(features, basis)
                        for features in spectrum.presence(batch["text"])
                    ]
                )
                * scales
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(total.size), "value": total.ravel()}
        )

    moments_df = (
        map_chunks(
            examples_df.repartition(8), compute_moments, "cell long, value double"
        )
        .groupBy("cell")
        .sum("value")
    )
    moments = np.array([value for _, value in sorted(moments_df.collect())]).reshape(
        len(landmark_bits), -1
    )
    gram, rhs = np.hsplit(moments, [len(landmark_bits)])
    landmark_features = np.unpackbits(landmark_bits, axis=1).astype(np.float32)
    landmark_kernel = (landmark_features @ landmark_features.T) * np.outer(
        scales, scales
    )
    coefficients = np.linalg.lstsq(gram + ridge * landmark_kernel, rhs, rcond=1e-10)[0]
    weights = landmark_features.T @ (coefficients * scales[:, None]).astype(np.float32)
    return LanguageModel(spectrum, languages, weights.astype(np.float64))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), predicted from the full `text` only. Requires no shuffle.

    A text that is null or has no letters gets `und` with a score of 0. Ties are broken alphabetically by language.
    Duplicate rows get identical predictions. Other columns pass through, and existing output columns are replaced.
    Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "language string, score double"
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        return_type,
        "text",
    )
    return unpack_row(
        pack_row(docs, answer=prediction),
        lang_pred="answer.language",
        score="answer.score",
    )
