"""Score documents for toxicity after deobfuscating abusive words.

The deobfuscated text is scored with a noisy-OR model: each learned lexicon term it contains has an independent
probability of making it toxic, so document length does not dilute the score. Terms are words and word stems,
in any language that the labels cover.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.llm.batches import TokenizedTexts, map_chunks, apply_text_udf
from shopwarden.llm.deobfuscation import CharacterModel
from shopwarden.llm.frames import pack_row, staged, unpack_row

_STEM_LENGTHS = (4, 5)
_EM_ITERATIONS = 60

# Subtracted from each term's expected toxic document count, so terms that only co-occur with abusive ones decay to 0.
_SPARSITY = 0.75

# Priors for abusive terms: the odds that a term is abusive, P(toxic | abusive term), and abusive terms per text.
_PRIOR_ODDS = 1e-4
_PURITY = 0.95
_TERMS_PER_TEXT = 8

# Abusive words are obfuscated far more often than others, so the decoder assumes they make up this share of words.
_OBFUSCATED_FRACTION = 0.05


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (e.g. `idio*`). The stem is null if the word is too short."""
    yield vocabulary
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "", "*"
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
        )


def _find_term_occurrences(
    words: TokenizedTexts, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs for which the text contains the term."""
    pairs = []
    for word_forms in _extract_terms(words.vocabulary):
        term_idx = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[words.ids]
        matches = np.flatnonzero(term_idx >= 0)
        pairs.append(
            (np.searchsorted(words.offsets, matches, side="right") - 1) * len(terms)
            + term_idx[matches]
        )
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], max(len(terms), 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity model.

    `lexicon` maps each term to its probability of making a text toxic; `baseline` is the probability that a text
    with no lexicon terms is toxic.
    """

    characters: CharacterModel
    lexicon: dict[str, float]
    baseline: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        terms = pa.array(list(self.lexicon), pa.string())
        text_idx, term_idx = _find_term_occurrences(
            TokenizedTexts.of(self.characters.restore(texts)), terms
        )
        log_p_nontoxic = np.bincount(
            text_idx,
            np.log1p(-np.array(list(self.lexicon.values())))[term_idx],
            len(texts),
        )
        matched_terms = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), terms.take(term_idx)
        )
        return pa.StructArray.from_arrays(
            [1 - (1 - self.baseline) * np.exp(log_p_nontoxic), matched_terms],
            ["score", "terms"],
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = TokenizedTexts.of(batch["text"])
        terms = (
            pa.concat_arrays(list(_extract_terms(words.vocabulary)))
            .unique()
            .drop_null()
        )
        text_idx, term_idx = _find_term_occurrences(words, terms)
        toxic_term_idx = term_idx[
            batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        ]
        doc_freq, toxic_freq = (
            np.bincount(idx, minlength=len(terms)) for idx in (term_idx, toxic_term_idx)
        )
        yield pa.RecordBatch.from_pydict(
            {"term": terms, "texts": doc_freq, "toxic": toxic_freq}
        )


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, int]:
    """Return the terms most predictive of toxicity by likelihood ratio, mapped to their document frequency."""
    counts = map_chunks(examples, _count_terms, "term string, texts long, toxic long")
    counts = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")

    def class_llr(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / doc_freq / expected_rate)
        ).otherwise(0)

    log_likelihood_ratio = class_llr(toxic_freq, toxic_rate) + class_llr(
        doc_freq - toxic_freq, 1 - toxic_rate
    )
    candidates = counts.filter(
        (toxic_freq >= 2) & (toxic_freq > doc_freq * (1 + toxic_rate) / 2)
    )
    top_terms = (
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms + 1)
        .select("term", "texts")
        .collect()
    )
    if len(top_terms) > max_terms:
        warnings.warn(
            f"max_terms={max_terms} leaves out {candidates.count() - max_terms} telling terms",
            stacklevel=3,
        )
    return dict(top_terms[:max_terms])


def _marginal_probabilities(
    text_idx: np.ndarray, term_idx: np.ndarray, doc_freq: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Estimate each term's probability independently, since insults co-occur and would explain each other away.

    The total evidence from each text is capped at a few terms. Otherwise every rare word in a heavily duplicated
    toxic text would be scored as abusive.
    """
    toxic_freq = np.bincount(term_idx, minlength=len(doc_freq))
    benign_log_odds = (doc_freq - toxic_freq) * np.log(
        (1 - toxic_rate) / (1 - _PURITY)
    ) - np.log(_PRIOR_ODDS)

    def abusive_posterior(toxic_counts: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, benign_log_odds - toxic_counts * np.log(_PURITY / toxic_rate)
            )
        )

    abusive_per_text = np.bincount(text_idx, abusive_posterior(toxic_freq)[term_idx])
    weighted_freq = np.bincount(
        term_idx,
        (_TERMS_PER_TEXT / abusive_per_text.clip(_TERMS_PER_TEXT))[text_idx],
        len(doc_freq),
    )
    return (
        abusive_posterior(weighted_freq)
        * _PURITY
        * toxic_freq
        / (doc_freq + 1)
        * (toxic_freq >= (1 + _PURITY) / 2 * doc_freq)
    )


def _fit_term_probabilities(
    text_idx: np.ndarray,
    term_idx: np.ndarray,
    doc_freq: np.ndarray,
    n_toxic: int,
    n_total: int,
) -> tuple:
    """Fit by expectation maximisation, splitting responsibility for each toxic text among its terms and the baseline."""
    probs = np.bincount(term_idx, minlength=len(doc_freq)) / (doc_freq + 1)
    baseline = (n_toxic + 0.5) / (n_total + 2)
    min_probs = _marginal_probabilities(text_idx, term_idx, doc_freq, baseline)
    for _ in range(_EM_ITERATIONS):
        p_toxic = 1 - (1 - baseline) * np.exp(
            np.bincount(text_idx, np.log1p(-probs)[term_idx], n_toxic)
        )
        expected_counts = np.bincount(
            term_idx, probs[term_idx] / p_toxic[text_idx], len(probs)
        )
        probs = (
            np.maximum(expected_counts - _SPARSITY, 0.1 * expected_counts) / doc_freq
        )
        baseline = ((baseline / p_toxic).sum() + 0.5) / (n_total + 2)
    return np.maximum(probs, min_probs), float(baseline)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on every `text`, and the lexicon on documents whose `doc_id` has a `toxic` label.

    The lexicon has at most `max_terms` terms and is trained on a pseudorandom sample of at most `max_examples`
    labelled documents, which bounds the data that is broadcast and collected. If more terms qualify, the weakest
    are dropped and a warning reports how many. Label rows containing a null are ignored, and a document with
    several labels is toxic if any of them is true. Examples are deduplicated by `doc_id` and then by text and
    label. Without toxic examples the lexicon is empty and every score is low.
    """
    spark = docs.sparkSession
    ngrams = CharacterModel.count(docs)
    broadcast_model = spark.sparkContext.broadcast(CharacterModel.of(ngrams))
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    deobfuscated_text = apply_text_udf(
        spark, lambda texts: broadcast_model.value.restore(texts), "string", "text"
    )
    examples = staged(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("text", deobfuscated_text)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("toxic", "text")
        .distinct()
    )
    n_total, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    candidates = _select_candidate_terms(
        examples, (n_toxic + 0.5) / (n_total + 1), max_terms
    )
    terms = pa.array(list(candidates), pa.string())

    def match_terms(texts: pa.Array) -> pa.Array:
        text_idx, term_idx = _find_term_occurrences(TokenizedTexts.of(texts), terms)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), term_idx
        )

    matches = sorted(
        examples.filter("toxic")
        .select(apply_text_udf(spark, match_terms, "array<long>", "text"))
        .collect()
    )
    text_idx, term_idx = (
        np.array(
            [(i, j) for i, (indices,) in enumerate(matches) for j in indices], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    probs, baseline = _fit_term_probabilities(
        text_idx, term_idx, np.array(list(candidates.values())), n_toxic, n_total
    )
    lexicon = {
        term: prob
        for term, prob in zip(candidates, probs.tolist(), strict=True)
        if prob > 0.001
    }
    abusive_words = [
        word for word, prob in lexicon.items() if prob >= 0.5 and not word.endswith("*")
    ]
    return ToxicityModel(
        CharacterModel.of(ngrams, abusive_words, _OBFUSCATED_FRACTION),
        lexicon,
        baseline,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `toxic_terms`, the matched lexicon terms.

    Requires no shuffle. Null and empty texts get the model's baseline, and duplicate rows get equal scores. Other
    columns pass through and never affect the score; any that share a name with an output column are overwritten.
    Texts and words of any length are decoded in linear time, without truncation. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, terms array<string>"
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.score(texts),
        schema,
        "text",
    )
    return unpack_row(
        pack_row(docs, answer=prediction),
        score="answer.score",
        toxic_terms="answer.terms",
    )
