"""Exact, near, passage and line deduplication against plain-Python answers.

The corpora are made up for the tests: copies, near copies, shared passages and
lines, with null, empty and very long texts, ties and columns whose names clash
with the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import near_copies as near
from marketlake.llm import passages
from marketlake.llm.common import connected_components
from marketlake.llm.exact_copies import exact_copies
from marketlake.llm.lines import LOWER, STRIPPED, UPPER, without_repeated_lines
from marketlake.llm.passages import repeated_passages, sequence_hashes

SCHEMA = "doc_id long, text string, keep_id string, rep string, digest string, pos string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "的", " x"]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "a\n\n\nb"]
    shared = " ".join(rng.choices(words, k=30))
    boiler = ["This line is found in many documents.", "  THIS line is found in many documents.\t", "short"]
    for _ in range(40):
        body = rng.choices(words, k=rng.randint(5, 120))
        texts.append(" ".join(body))
        for _ in range(rng.randint(0, 3)):
            copy = list(body)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy))
        if rng.random() < 0.4:
            texts.append(" ".join(rng.choices(words, k=9)) + " " + shared + "\n" + rng.choice(boiler) + "\nend")
    texts.append(" ".join(rng.choices(words, k=30_000)))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z", "p") for i, t in rows], SCHEMA).repartition(5)


def exact_answer(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.char_length(text).cast("string")], ids=["md5", "colliding"])
def test_exact_copies(docs, rows, digest):
    found = {r.doc_id: r for r in exact_copies(docs, digest).collect()}
    want = exact_answer(rows)
    assert {i: (r.keep_id, r.group_size, r.text_sha256) for i, r in found.items()} == want
    assert all(r.kept == (r.keep_id == i) for i, r in found.items())


def near_answer(rows, width, percent):
    sets = {}
    for i, t in rows:
        words = WORD.findall((t or "").translate(str.maketrans(UPPER, LOWER)))
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("block", [512, 3], ids=["one block", "many blocks"])
def test_near_copies(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near, "LIST_BLOCK", block)
    monkeypatch.setattr(near, "SHINGLE_BLOCK", 100 * block)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_copies(docs, width=2).collect()}
    assert found == near_answer(rows, 2, 80)


def test_connected_components(spark):
    # A long path, a star and a ring, with repeated and reversed edges.
    edges = [(i, i + 1) for i in range(100, 140)] + [(9, i) for i in range(10, 30)] + [(51, 52), (52, 53), (53, 51), (52, 51)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 9 for i in range(9, 30)} | {i: 51 for i in (51, 52, 53)}
    assert found == want


def test_repeated_passages(docs, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    want = {}
    for i, t in sorted(rows):
        words = WORD.findall(t or "")
        gone = set()
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j : j + 13]), i) < i:
                gone |= set(range(j, j + 13))
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert found == want
    assert any(n for _, n, _ in want.values())


def test_repeated_lines(docs, rows):
    def key(line):
        return line.strip(STRIPPED).translate(str.maketrans(UPPER, LOWER))

    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(i)
    want = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in without_repeated_lines(docs).collect()}
    assert found == want
    assert any(n for _, n, _ in want.values())


def test_passages_are_told_apart_by_their_words(spark, monkeypatch):
    """Hashes that can only be 0 to 3 make most sequences look repeated."""
    monkeypatch.setattr(passages, "sequence_hashes", lambda words, width: sequence_hashes(words, width) & np.uint64(3))
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.n_removed, r.kept_text == texts[r.doc_id]) for r in repeated_passages(df).collect()} == {(0, True)}


@pytest.mark.parametrize("operator", [exact_copies, near.near_copies, repeated_passages, without_repeated_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("operator", [exact_copies, near.near_copies, repeated_passages, without_repeated_lines])
def test_null_and_repeated_ids_keep_their_rows(spark, operator):
    text = " ".join(f"w{i}" for i in range(20))
    odd = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in operator(odd).collect()) == ["1", "1", "2", "None", "None"]
