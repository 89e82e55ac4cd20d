"""Restoring disguised words and scoring them. The insults and their corrupted spellings are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopwarden.llm import deobfuscation
from shopwarden.llm.batches import to_code_points, lengths_to_offsets
from shopwarden.llm.deobfuscation import (
    _REPEATED_OBFUSCATION_COST,
    _DISALLOWED,
    _Lattice,
)
from shopwarden.llm.queries import train_toxicity_model, toxicity_scores
from shopwarden.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import documents, with_clashing_columns
from tests.support import columns, collect_by_key, tuples

CLEAN_TEXT = "you are such a good friend and i will call soon to see the little garden in 2024 with 3 well-known people"
INSULTS = ["idiot", "loser", "stupid", "fool"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(CLEAN_TEXT.split(), k=30)
            + rng.sample(INSULTS, 2 * (n % 4 == 0))
        )
        for n in range(400)
    ]
    labels_df = columns(
        spark, doc_id=list(range(400)), toxic=[int(n % 4 == 0) for n in range(400)]
    )
    return fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("10$3R!", "loser"),
        ("stuuuuupiiid", "stupid"),
        ("f0000ol", "fool"),
        ("such a l o s e r.", "such a loser"),
        ("s.t.u.p.1.d", "stupid"),
        ("lloosseerr", "loser"),
        ("good,friend,1d10t", "good friend idiot"),
        ("idi\N{ZERO WIDTH SPACE}ot ｆｏｏｌ", "idiot fool"),
        ("Good people will call soon, in 2024!", "good people will call soon in 2024"),
        ("3 well-known", "3 well known"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert model.characters.restore(pa.array(["a b", written, "c"])).to_pylist() == [
        "a b",
        meant,
        "c",
    ]


def path_cost(model, lattice: _Lattice, positions: range, path) -> int:
    """Return the combined noisy-channel and language model cost of one decoding path for a word."""
    total = 0
    context = 0
    since_separator = math.inf
    is_elongated = False
    for position, candidate in zip(positions, path, strict=True):
        symbol = int(lattice.symbols[position, candidate])
        cost = int(lattice.costs[position, candidate])
        if symbol >= 0:
            total += cost + int(model.characters.costs[context * 32 + symbol])
            context = (context * 32 + symbol) % 32**3
            since_separator = since_separator + 1
            if symbol == 0:
                context = 0
                since_separator = math.inf
                is_elongated = False
        elif lattice.symbols[position, 0] == 0:
            total = total + (
                _REPEATED_OBFUSCATION_COST if since_separator <= 1 else cost
            )
            since_separator = 0
        else:
            total = total + (_REPEATED_OBFUSCATION_COST if is_elongated else cost)
            is_elongated = True
    return total + int(model.characters.costs[context * 32])


def decoded(model, words: list[str]) -> tuple[_Lattice, list[range], list[int]]:
    """Decode the words and return the lattice, each word's positions in it, and each Viterbi path's cost."""
    code_points, lengths = to_code_points(pa.array(words))
    lattice = _Lattice.of(code_points, lengths)
    offsets = lengths_to_offsets(lengths)
    best_path = model.characters._viterbi(lattice, lengths)
    word_spans = list(map(range, offsets[:-1], offsets[1:]))
    return (
        lattice,
        word_spans,
        [path_cost(model, lattice, span, best_path[span]) for span in word_spans],
    )


@pytest.mark.parametrize("stretch", [1, 4, 96])
def test_decoder_finds_minimum_cost_path(model, monkeypatch, stretch):
    monkeypatch.setattr(deobfuscation, "_STRETCH", stretch)
    rng = random.Random(0)
    lattice, word_spans, costs = decoded(
        model, ["".join(rng.choices("o01l.i!t", k=n % 7 + 1)) for n in range(200)]
    )
    for span, cost in zip(word_spans, costs, strict=True):
        paths = product(
            *[
                np.flatnonzero(lattice.costs[position] != _DISALLOWED)
                for position in span
            ]
        )
        assert cost == min(path_cost(model, lattice, span, path) for path in paths)


@pytest.mark.parametrize("guessing_rounds", [1, 8])
def test_chunked_decoding_preserves_path_cost_for_long_words(
    model, monkeypatch, guessing_rounds
):
    monkeypatch.setattr(deobfuscation, "_GUESSING_ROUNDS", guessing_rounds)
    rng = random.Random(0)
    words = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("o01l.i!t", "0123456789", "abcdefghi,")
    ]
    words += ["10" * 400, "a" + "-=" * 400 + "b"]
    chunked_costs = decoded(model, words)[2]
    monkeypatch.setattr(deobfuscation, "_STRETCH", 1000)
    assert chunked_costs == decoded(model, words)[2]


def test_score_is_noisy_or_of_matched_words_and_stems(spark, model):
    rng = random.Random(0)
    texts = [
        rng.choices([*CLEAN_TEXT.split(), *INSULTS, "idiotic", "foolish"], k=n % 20)
        for n in range(100)
    ]
    scored_df = score_toxicity(documents(spark, enumerate(map(" ".join, texts))), model)
    for doc_id, score, toxic_terms in tuples(
        scored_df, "doc_id", "score", "toxic_terms"
    ):
        stems = [
            f"{word[:length]}*"
            for word in texts[doc_id]
            for length in (4, 5)
            if len(word) >= length
        ]
        expected_terms = {*texts[doc_id], *stems} & model.lexicon.keys()
        assert score == pytest.approx(
            1
            - (1 - model.baseline)
            * math.prod(1 - model.lexicon[term] for term in expected_terms)
        )
        assert sorted(toxic_terms) == sorted(expected_terms)


def test_obfuscated_words_are_flagged_at_any_position(spark, large_data):
    fitted_model = train_toxicity_model(spark, large_data)
    toxic_words = [
        word
        for word, probability in fitted_model.lexicon.items()
        if probability >= 0.5 and "*" not in word
    ]
    obfuscators = [
        lambda word: word.translate(str.maketrans("oieast", "013457")),
        " ".join,
        ".".join,
        lambda word: word[:2] + word[2] * 4 + word[3:],
        lambda word: "".join(letter * 2 for letter in word),
    ]
    templates = [
        "{}",
        "such a {} and",
        "the,and," * 11 + "the,{}",
        "the,and," * 500 + "{},the",
    ]
    for obfuscate, template in product(obfuscators, templates):
        if "," not in template or " " not in obfuscate("word"):
            scores = fitted_model.score(
                pa.array([template.format(obfuscate(word)) for word in toxic_words])
            ).field("score")
            assert np.mean(scores.to_numpy() >= 0.5) >= 0.9, template.format(
                obfuscate("word")
            )[-30:]


def test_handles_edge_case_documents(spark, model):
    long_text = f"{CLEAN_TEXT}. " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "1 d i 0 t"),
        (5, "1" * 100_000),
        *[(None, "l0ser")] * 2,
    ]
    scored_df = score_toxicity(with_clashing_columns(documents(spark, rows)), model)
    actual = tuples(scored_df, "doc_id", "score", "toxic_terms", "answer")
    assert [score >= 0.5 for _, score, *_ in actual] == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
    ]
    assert (
        actual[0][1:] == (pytest.approx(model.baseline), [], "extra")
        and "idiot" in actual[3][2]
    )
    assert (
        actual[-1] == actual[-2]
        and tuples(score_toxicity(documents(spark, []), model)) == []
    )


def test_handles_edge_case_labels(spark):
    texts = [f"{'nice ' * n}{'fool' * (n < 4)}" for n in range(12)]
    duplicates = dict.fromkeys(range(20, 40), "much copied fool")
    docs_df = documents(
        spark, [*enumerate(texts), *duplicates.items(), (0, None), (None, "nice")]
    )
    labels = [*[(n, int(n < 4)) for n in range(12)], *[(n, 1) for n in duplicates]]
    labels += [(0, 0), (5, None), (None, 1), (99, 1)]
    fitted_model = fit_toxicity_model(
        *map(
            with_clashing_columns,
            [docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)],
        )
    )
    assert set(fitted_model.lexicon) == {"fool", "fool*"}
    with pytest.warns(UserWarning, match="leaves out 1 telling"):
        fit_toxicity_model(
            docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_terms=1
        )
    for corpus_df in (docs_df, documents(spark, [])):
        model_without_labels = fit_toxicity_model(
            corpus_df, spark.createDataFrame([], LABEL_SCHEMA)
        )
        assert all(
            score < 0.5
            for (score,) in tuples(
                score_toxicity(docs_df, model_without_labels), "score"
            )
        )


def test_held_out_accuracy(spark, large_data):
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_data).filter("held_out").join(labels_df, "doc_id")
    )
    flag_rate_by_label = collect_by_key(
        held_out_df.groupBy("toxic").agg(F.avg("predicted").alias("flagged")),
        "toxic",
        "flagged",
    )
    # About 5% of the texts labelled toxic contain no abusive word, so no scorer could flag them.
    assert flag_rate_by_label[1] > 0.88 and flag_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert tuples(toxicity_scores(spark, str(tmp_path))) == tuples(
        toxicity_scores(spark, small_data)
    )
