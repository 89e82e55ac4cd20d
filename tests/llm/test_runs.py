"""Periodic runs against a trial of every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from shopwarden.llm.queries import periodic_runs
from shopwarden.llm.runs import find_runs, longest_run
from tests.llm.support import (
    documents,
    find_runs_brute_force,
    with_clashing_columns,
    split_words,
)
from tests.support import get_executed_plan, collect_records


def collect_runs(runs_df) -> list[tuple]:
    rows = sorted(
        collect_records(runs_df), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


@pytest.mark.parametrize(("min_length", "min_exponent"), [(1, 2), (5, 2.5), (6, 4)])
def test_runs_match_brute_force(spark, min_length, min_exponent):
    rng = random.Random(min_length)

    def generate_nested_repeats(depth: int) -> str:
        if not depth:
            return rng.choice("abc")
        unit = "".join(
            generate_nested_repeats(rng.randrange(depth))
            for _ in range(rng.randint(1, 3))
        )
        return unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]

    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [
        *fibonacci,
        *[generate_nested_repeats(3) for _ in range(200)],
        *[rng.choices("ab", k=n) for n in range(80)],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, sequences)))
    runs_df = find_runs(docs_df, min_length=min_length, min_exponent=min_exponent)
    assert collect_runs(runs_df) == [
        find_runs_brute_force(list(words), min_length, min_exponent)
        for words in sequences
    ]


def test_corpus_runs_are_found_without_shuffle(spark, small_data):
    runs_df = periodic_runs(spark, small_data)
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_runs(runs_df) == [
        find_runs_brute_force(split_words(text)) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(runs_df)


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs_df = documents(spark, [(1, "x " * 6 + "a b " * 4 + "y " * 8), (2, "no run")])
    actual = collect_records(
        find_runs(docs_df).orderBy("doc_id").select(longest_run("runs").alias("run"))
    )
    assert actual == [{"run": {"start": 6, "length": 8, "period": 2}}, {"run": None}]


def test_handles_edge_case_documents(spark):
    long_text = " ".join(map(str, range(50_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "ha " * 300_000),
        (5, f"so {f'{long_text} ' * 4}0 1 end"),
    ]
    rows += [
        *[(6, "é\té\né\x0bé\x0cé\ré É é\N{NO-BREAK SPACE}é")] * 2,
        (None, "a a a"),
        (None, "a a a"),
    ]
    assert collect_runs(
        find_runs(with_clashing_columns(documents(spark, rows, partitions=1)))
    ) == [
        *[([], "")] * 3,
        ([(0, 300_000, 1)], "ha"),
        ([(1, 200_002, 50_000)], f"so {long_text} end"),
        *[([(0, 6, 1)], "é É é\N{NO-BREAK SPACE}é")] * 2,
        *[([], "a a a")] * 2,
    ]
    assert collect_runs(find_runs(documents(spark, [(1, None)]))) == [([], "")]
    assert collect_runs(find_runs(documents(spark, []))) == []
