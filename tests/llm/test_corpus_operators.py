"""Fingerprints, mixing, archives, packing, toxicity and personal data on small made-up corpora."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import archives, packing, personal_data
from marketlake.llm.fingerprints import lexicon, likeness, with_fingerprint
from marketlake.llm.mixing import mix_sources, mixed_documents
from marketlake.llm.toxicity import fit_toxicity, toxicity_scores

DOCS = "doc_id long, text string, source string, size string, length string, rank string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], DOCS)


# Fingerprints


def test_fingerprints_follow_similarity(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(60):
        body = rng.choices(words, k=150)
        texts.append((" ".join(["the", "of", *body]), " ".join(["of", *body[:140], *rng.choices(words, k=10)])))
    texts += [(None, ""), ("the", "of"), ("the of", "of  the\n")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(texts)], "doc_id long, text string, edited string")
    known = lexicon(df, band=(1.0, 9.0))
    both = with_fingerprint(with_fingerprint(df, known, "text", "a"), known, "edited", "b")
    found = {r.doc_id: r for r in both.withColumn("near", likeness(F.col("a"), F.col("b"))).collect()}
    assert all(found[i].near > 0.5 for i in range(60))
    assert len({found[i].a for i in range(60)}) == 60
    assert (found[60].near, found[61].near, found[62].near) == (1.0, 0.0, 1.0)


# Mixing


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), rng.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(300)]
    rows += [(900, None, "b"), (901, "", "only empty"), (902, "x " * 20_000, "b")]
    docs = documents(spark, rows)
    found = mix_sources(docs).collect()
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    # Raise a common level until the targets add up to 150 % of all words.
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 10.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        full = sum(min(2 * sizes[s], level * weight[s]) for s in sizes) < 1.5 * sum(sizes.values())
        low, high = (level, high) if full else (low, level)
    source = {i: s for i, _, s in rows}
    taken = Counter()
    assert len(found) == len(rows)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s]
        assert r.target == pytest.approx(min(2 * sizes[s], low * weight[s]), abs=1e-3)
        assert 0 <= r.taken <= 2 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[source[r.doc_id]] - r.target) <= 1 for r in found)
    assert {tuple(r) for r in found} == {tuple(r) for r in mix_sources(docs.repartition(7)).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({r.doc_id: r.taken for r in found if r.taken})


def test_mix_of_nothing(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [(1, None, None)])).collect()] == [0]


# Archives


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>", "", None, "<p>a</p>", "é" * 50_000, "<p>a</p>", ""]
    pages = spark.createDataFrame(
        [(10 - i, None if i == 2 else f"http://site.test/{i}\r\nX: y", h, "n") for i, h in enumerate(html)],
        "page_id long, url string, html string, digest string",
    )
    path = os.path.join(tempfile.mkdtemp(), "archives")
    archives.write_archives(pages, path)
    found = {r.page_id: r for r in archives.resolve_revisits(archives.read_archives(spark, path)).collect()}
    payloads = {10 - i: (h or "").encode() for i, h in enumerate(html)}
    first = {p: min(i for i, q in payloads.items() if p == q) for p in payloads.values()}
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        r = found[i]
        assert (bytes(r.payload), r.payload_bytes) == (payload, len(payload))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first[payload] == i else ("revisit", first[payload]))


def test_small_payloads_are_always_stored(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    path = os.path.join(tempfile.mkdtemp(), "archives")
    archives.write_archives(pages, path, min_bytes=3)
    kinds = {r.page_id: r.record_type for r in archives.read_archives(spark, path).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_every_row_gives_one_record(spark):
    # Null and repeated ids, with equal and with different payloads.
    rows = [(None, None, "a"), (None, "http://x/1", "b"), (7, "http://x/2", "a"), (7, "http://x/2", "a"), (7, "http://x/3", "c"), (8, None, None)]
    path = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = archives.resolve_revisits(archives.read_archives(spark, path)).collect()
    assert Counter((r.page_id, bytes(r.payload).decode()) for r in records) == Counter((i, t or "") for i, _, t in rows)
    assert len({r.record_id for r in records}) == len(rows)
    assert sorted((str(r.page_id), r.refers_to) for r in records if r.record_type == "revisit") == [("7", 7), ("None", 7)]


def test_no_pages(spark):
    path = os.path.join(tempfile.mkdtemp(), "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0


# Packing


@pytest.mark.parametrize("seed", range(12))
def test_packing_plans_place_every_length(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 2048])
    counts = Counter(rng.randint(1, capacity) for _ in range(rng.choice([1, 7, 60, 2000])))
    plan = packing.pack_lengths(dict(counts), capacity)
    placed = Counter()
    for filling, copies in plan:
        assert sum(filling) <= capacity
        placed.update({n: filling.count(n) * copies for n in set(filling)})
    assert placed == counts
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    assert least <= sum(c for _, c in plan) <= 1.1 * least + 2


def test_packing_finds_the_fewest_sequences():
    plan = packing.pack_lengths(dict.fromkeys((1024, 1000, 698, 600, 350, 220, 204), 1), 2048)
    assert sorted((sorted(filling), copies) for filling, copies in plan) == [([204, 220, 600, 1024], 1), ([350, 698, 1000], 1)]


def test_packed_tokens(spark):
    path = packing.word_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(2)
    alphabet = ["a", "b", "Z", "é", "É", "1", "9", ".", ",", "!", "|", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "的", "́", " ", "\x1c"]
    texts = [None, "", " ", "|", "a | b", "x" * 9000, "word " * 5000]
    texts += [" ".join("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    found = packing.pack_documents(docs, path, capacity=128).collect()
    want = set()
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        for k in range(0, len(ids), 128):
            want.add((i, k // 128, k, len(ids[k : k + 128]), zlib.crc32(ids[k : k + 128].tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == want
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128
    assert packing.pack_documents(documents(spark, []), path).count() == 0


# Toxicity. The labelled sentences are made up for the test.


def test_scores_ignore_which_group_is_named(spark):
    rng = random.Random(4)
    filler = [f"word{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        words = rng.choices(filler, k=12)
        if toxic:
            words.append(rng.choice(["dreadfool", "dreadfools"]))
        # In the labels, one group is named in most abuse.
        words.append("muslims" if rng.random() < (0.8 if toxic else 0.05) else "christians")
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    docs, marks = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    tests = documents(
        spark,
        [(1, "muslims worda", None), (2, "christians worda", None), (3, "you dreadfool", None), (4, None, None), (5, "", None)],
    )

    def scores(fairness):
        return {r.doc_id: r.score for r in toxicity_scores(tests, fit_toxicity(docs, marks, fairness=fairness)).collect()}

    plain, fair = scores(0.0), scores(10.0)
    # The odds differ by less than a fifth with the penalty, and several times without.
    assert max(fair[1], fair[2]) < 1.2 * min(fair[1], fair[2])
    assert max(plain[1], plain[2]) > 3 * min(plain[1], plain[2])
    assert fair[3] > 0.7 > 0.3 > fair[1]
    assert fair[4] == fair[5] < 0.5


def test_rarer_words_count(spark):
    # Made-up words; one in 130 of the toxic texts has another insult than the rest.
    rows = [(i, "fine day" if i % 2 else "zarb day" if i % 260 == 0 else "grok day", None) for i in range(13_000)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _, _ in rows], "doc_id long, toxic int")
    assert fit_toxicity(documents(spark, rows), labels).weights["zarb"] > 0


def test_no_model_without_both_classes(spark):
    docs = documents(spark, [(1, "a", None), (None, None, None)])
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) is None
    assert [r.score for r in toxicity_scores(docs, None).collect()] == [0.0, 0.0]


# Personal data. All addresses and numbers are made up for the test.


def test_base_spans():
    def found(t):
        return [(personal_data.KINDS[k], t[s:e]) for s, k, e in personal_data.base_spans(t)]

    assert found("write to a.b@mail.example.com, now") == [("email", "a.b@mail.example.com")]
    assert found("10.0.0.1 and 10.0.0.256 and 1.2.3") == [("ip", "10.0.0.1")]
    assert found("é 4111 1111-1111 1111 4111 1111 1111 1112") == []
    assert found("é 4111 1111-1111 1111; 4111111111111112") == [("card", "4111 1111-1111 1111")]
    assert found("+1 (555) 010-9999 or 555 010 9999 or +12 34") == [("phone", "+1 (555) 010-9999")]
    assert found("") == []


def plain_spans(t):
    """Every match of the plain patterns, each position being tried."""
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, t):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fits = (
                True,
                all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else False,
                14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                10 <= len(digits) <= 15,
            )
            if fits[kind]:
                yield m.start(), kind, m.end()


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(4)
    pieces = [*"aZ9@@..._-+ ()é", "4111111111111111", "10.0.0.1", "+1 555", "a@b.c", "007", " 1234", "@x.y"]
    seen = set()
    for _ in range(20_000):
        t = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        found = personal_data.base_spans(t)
        assert found == sorted(plain_spans(t)), t
        seen |= {k for _, k, _ in found}
    assert seen == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "t",
    ["7" * 10**6, "1.2.3." + "0" * 5000, "a" * 10**6 + "@", "a@" * 10**5, "1." * 10**5, "+1 (" * 10**5, "x" * 10**6 + " a@b.c"],
    ids=["digits", "zeros", "letters", "at signs", "dots", "brackets", "letters and an address"],
)
def test_odd_texts_take_little_time(t):
    before = time.process_time()
    base = personal_data.base_spans(t)
    list(personal_data.proposals(t, base))
    assert time.process_time() - before < 3


def test_rows_without_an_id_are_searched_too(spark):
    # A made-up phone number beside a made-up card number, which hides both from the strict patterns.
    rows = [(None, "so +1 (555) 555-1234 4111111111111111 it", None), (None, "a@b.c", None)]
    found = personal_data.personal_data(documents(spark, rows)).collect()
    assert sorted(len(r.spans) for r in found) == [1, 2]


def test_similar_numbers_are_added(spark):
    rng = random.Random(6)
    rows = []
    for i in range(800):
        number = f"{rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        other = f"order {rng.randint(10**6, 10**7 - 1)} of"
        rows.append((i, f"call +1 ({number} today" if i % 2 else f"see {other} that day", None))
    rows += [(900, None, None), (901, "", None)]
    found = {r.doc_id: r for r in personal_data.personal_data(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, r in found.items():
        assert len(r.base) == (i % 2 if i < 900 else 0)
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))
        assert i % 2 == 1 or not r.spans
    assert personal_data.personal_data(documents(spark, [])).count() == 0


def card(rng):
    """A made-up card number."""
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if personal_data.luhn(digits + d))


def test_neighbouring_numbers_are_told_apart(spark):
    # Made-up phone and card numbers; in every 40th text they stand together, which hides both from the strict patterns.
    rng = random.Random(8)
    rows, hidden = [], {}
    for i in range(1200):
        phone, number = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", card(rng)
        wrong = number[:-1] + str((int(number[-1]) + 3) % 10)
        if i % 40 == 0:
            hidden[i] = {phone, number}
        rows.append((i, f"so {phone} {number} it" if i in hidden else f"a {phone} is, or {number} was; {wrong} not", None))
    found = {r.doc_id: r for r in personal_data.personal_data(documents(spark, rows)).collect()}
    for i, t, _ in rows:
        spans = {t[s.start : s.end] for s in found[i].spans}
        assert spans == hidden[i] if i in hidden else len(found[i].base) == len(spans) == 2


@pytest.mark.parametrize("addresses", [0, 60_000], ids=["small table", "mostly addresses"])
def test_neighbouring_numbers_of_rare_kinds_are_found(spark, addresses):
    # Made-up numbers as above, few of them or few beside very many IP addresses.
    rng = random.Random(9)
    rows, hidden = [], {}
    for i in range(200 if addresses else 20):
        phone, number = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", card(rng)
        if i % 40 == 0:
            hidden[i] = {phone, number}
        wrong = number[:-1] + str((int(number[-1]) + 3) % 10)
        rows.append((i, f"so {phone} {number} it" if i in hidden else f"a {phone} is, or {number} was; {wrong} not", None))
    for i in range(addresses // 100):
        rows.append((1000 + i, ", ".join(f"10.{i % 256}.{j}.7 or 1.{j}.{i}.999" for j in range(100)), None))
    found = {r.doc_id: r for r in personal_data.personal_data(documents(spark, rows)).collect()}
    for i, t, _ in rows:
        if i in hidden:
            assert {t[s.start : s.end] for s in found[i].spans} == hidden[i]
