"""Periodic runs, fingerprints and ranked search against plain versions; the texts are made up for the tests."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from vitalstream.llm import fingerprints, periodic_runs, ranked_search

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "!!"), (904, "x"), (None, "one two"), (None, None), (905, "x"), (905, "x")]


def _frame(spark, rows):
    """Documents with further columns, named like those that the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", 1, "b") for i, t in rows],
                                 "doc_id bigint, text string, id string, term int, runs string")


def _runs(words, least=24, periods=3):
    found = {}
    for period in range(1, len(words) // periods + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(least, periods * period):
                found.setdefault((i, length), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 8)):
        unit = [rng.choice("abcD"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 70)]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(2)
    texts = [" \n".join(_repetitive(rng)) for _ in range(300)] + ["A a " * 40]
    got = periodic_runs.periodic_runs(_frame(spark, [*enumerate(texts), *ODD])).collect()
    assert len(got) == len(texts) + len(ODD)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    for i, text in enumerate(texts):
        words, r = text.split(), by_id[i]
        expected = _runs(words)
        assert [tuple(x) for x in r.runs] == expected
        dropped = {w for start, length, period in expected for w in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for n, w in enumerate(words) if n not in dropped)
        if expected:
            most = max(length / period for _, length, period in expected)
            assert tuple(r.strongest) == next(x for x in expected if x[1] / x[2] == most)
    assert all(by_id[i].runs == [] and by_id[i].strongest is None for i in range(900, 906))
    assert by_id[900].collapsed == by_id[902].collapsed == "" and by_id[904].collapsed == "x"


def test_runs_of_very_long_texts():
    line = np.arange(20, dtype=np.uint64)
    lines = np.concatenate([np.append(line, np.uint64(100 + i)) for i in range(20_000)])
    assert periodic_runs.runs_of(lines, 24, 3) == []
    assert periodic_runs.runs_of(np.tile(line, 10_000), 24, 3) == [(0, 200_000, 20)]


def test_fingerprints_of_odd_texts(spark):
    rows = _frame(spark, ODD).select("doc_id", fingerprints.fingerprint("text").alias("p"))
    assert {r.p for r in rows.where("doc_id IN (900, 901)").collect()} == {"3::"}
    assert rows.where("doc_id IN (904, 905)").select("p").distinct().count() == 1
    assert {r.x for r in rows.select(fingerprints.likeness("p", "p").alias("x")).collect()} == {1.0}
    assert len(fingerprints.fingerprint_of("ab" * 3_000_000)) < 1000


def test_empty_tables_give_no_rows(spark):
    none, queries = _frame(spark, ODD).limit(0), spark.createDataFrame([(1, "x")], "item_id bigint, text string")
    assert periodic_runs.periodic_runs(none).count() == 0
    assert none.select(fingerprints.fingerprint("text")).count() == 0
    assert ranked_search.ranked_documents(none, queries).count() == 0
    assert ranked_search.ranked_documents(_frame(spark, ODD), queries.limit(0)).count() == 0
