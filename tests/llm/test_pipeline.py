"""The whole pipeline over a small corpus that is made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from marketlake.session import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _size string, _turn int"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Clean, toxic and copied documents, some without an id or under one that others have, and odd texts."""
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("mor", "tal", "vin", "sek", "dru", "pol") for b in ("a", "en", "is", "or", "um", "ette")]
    clean = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    toxic = [t + " grokfool" for t in (" ".join(rng.choices(words, k=60)) for _ in range(200))]
    rows = [(i, t) for i, t in enumerate(clean + toxic)]
    labels = [(i, 1, int(i >= 300)) for i in range(500)]
    rows += [
        (None, clean[0] + " "), (None, clean[1].replace(words[0], "new", 1)), (None, toxic[0]), (None, "only here " + " ".join(rng.choices(words, k=60))),
        (7, "same id " + " ".join(rng.choices(words, k=60))), (None, None), (900, ""), (901, "x " * 5000),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", rng.choice(["web", "books", None]), len(t or ""), "s", 1) for i, t in rows]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_rows_without_their_own_id_go_through_all_stages(spark, root, monkeypatch):
    before = read_table(spark, root, "documents")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:3])
    kept = corpus_pipeline.run(spark, root)
    assert kept.columns == before.columns
    rows = kept.collect()
    texts = [r.text for r in rows]
    assert len({r.doc_id for r in rows}) == len(rows)
    assert not any(t and "grokfool" in t for t in texts)
    # One of each group of copies stays, and what has no copy stays whatever its id.
    assert sum("only here" in (t or "") for t in texts) == sum("same id" in (t or "") for t in texts) == 1
    assert sum(not (t or "").strip() for t in texts) == 1
    assert len(rows) == 300 + 2 + 1 + 1


def test_mix_keeps_all_columns(spark, root):
    docs = corpus_pipeline.with_own_ids(read_table(spark, root, "documents"))
    mixed = corpus_pipeline.mix(spark, docs, root)
    assert mixed.columns == docs.columns
    assert {(r._size, r._turn) for r in mixed.collect()} == {("s", 1)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_packed_sequences_are_full_and_gapless(spark, root):
    pieces = corpus_pipeline.run(spark, root).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert pieces and max(ends.values()) <= 2048
