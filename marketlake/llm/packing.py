"""Packing tokenised documents into as few training sequences as possible.

Documents of the same length are interchangeable, so a packing is a list of
fillings (lengths that share a sequence) with a number of copies each. It is
found from the count of each length alone, a table no longer than a sequence,
by bin completion. Documents then take their places by rank within their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice
from operator import add
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.common import documents, stored, text, with_running_total

CAPACITY = 2048
END_ID = 0
# Completions that the search tries, and steps whose tables of sums it keeps.
STEPS = 20_000
KEPT = 32

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of words (bytes) as little-endian 32-bit numbers, remembered up to ``limit`` words at a time.

    Valid for tokenizers that mark the ends of words, never join tokens across
    white space and ignore case. New words are encoded together, which costs a
    fraction of encoding them one by one.
    """

    limit = 1_000_000
    word_end = "</w>"

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.stems: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith(self.word_end)]] = True

    def ids(self, words: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([words], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        new = words.difference(self)
        if len(self) + len(new) > self.limit:
            self.clear()
            self.stems.clear()
            new = words
        # Letters followed by punctuation are one word of the tokenizer's and then another. Some
        # letters are several characters in the tokenizer's form, such as a dotted capital I.
        split, heads, tails = [], [], []
        for w in new:
            t = w.decode()
            stem = t.rstrip(punctuation)
            if stem.isalpha() and (stem.isascii() or normalize("NFC", stem).lower().isalpha()):
                split.append(w)
                heads.append(stem)
                tails.append(t[len(stem) :])
            else:
                self[w] = self.ids(t).tobytes()
        stems = list(set(heads).difference(self.stems))
        # The end of a word tells where the next begins.
        ids = self.ids(" ".join(stems))
        cuts = (4 * (np.nonzero(self.ends[ids])[0] + 1)).tolist()
        if len(cuts) == len(stems):
            data = ids.tobytes()
            self.stems.update((t, data[i:j]) for t, i, j in zip(stems, [0, *cuts], cuts))
        else:
            # Letters newer than the tokenizer's tables don't make words.
            encoded = self.tokenizer.encode_batch_fast(stems, add_special_tokens=False)
            self.stems.update((t, np.array(e.ids, "<u4").tobytes()) for t, e in zip(stems, encoded))
        for tail in set(tails).difference(self.tails):
            self.tails[tail] = self.ids(tail).tobytes()
        self.update(zip(split, map(add, map(self.stems.get, heads), map(self.tails.get, tails))))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of ``capacity`` ids; the last may be shorter.

    ``tokenizer`` is the path of a tokenizer file.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(definition)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                # Names of special tokens are told from other text by their case.
                texts = [x.as_py() for x in some.column("data")]
                words = [(x if b"<|" in x else x.lower()).split() for x in texts]
                known.learn(set().union(*words))
                rows = []
                for doc_id, found in zip(some.column("doc_id").to_pylist(), words):
                    ids = b"".join(map(known.__getitem__, found)) + end
                    for i, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        rows.append((doc_id, i, start // 4, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(c) for c in zip(*rows)]
                columns[1] = columns[1].cast(pa.int32())
                columns[0] = columns[0].cast(pa.int64())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), text().cast("binary").alias("data")).mapInArrow(cut, PIECES)


def fillings(left: int, counts: dict[int, int]) -> Iterator[tuple[int, ...]]:
    """Every way to fill ``left`` with documents of the lengths in ``counts``, least waste and longest documents first.

    A single document that fills it leaves nothing better.
    """
    if counts.get(left):
        yield (left,)
        return
    lengths = sorted(n for n in counts if n <= left)
    most = [min(counts[n], left // n) for n in lengths]
    # Bit t of reached[i] tells whether the first i lengths can add up to t.
    reached = [1]
    for n, copies in zip(lengths, most):
        sums, some = reached[-1], 1
        while copies:
            some = min(some, copies)
            sums |= sums << some * n
            copies -= some
            some *= 2
        reached.append(sums & (2 << left) - 1)

    def exact(total: int, i: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for j in range(min(i, bisect_right(lengths, total)) - 1, -1, -1):
            if not reached[j + 1] >> total & 1:
                return
            n = lengths[j]
            for copies in range(min(most[j], total // n), 0, -1):
                if reached[j] >> total - copies * n & 1:
                    for others in exact(total - copies * n, j):
                        yield (n,) * copies + others

    for total in range(left, -1, -1):
        if reached[-1] >> total & 1:
            yield from exact(total, len(lengths))


def dominated(filling: tuple[int, ...], rest: int, counts: dict[int, int]) -> bool:
    """Whether a document left out fits in the place of some of ``filling`` and is at least as long.

    ``rest`` is what the filling wastes. One document in the place of one other must be longer.
    """
    single, several = 0, 0
    for n in filling:
        several |= (single | several) << n
        single |= 1 << n
    unused = [n for n, c in counts.items() if c > filling.count(n)]
    window = (1 << rest + 1) - 1
    # Sums from n - rest to n; the empty sum stands for room that is left.
    return any(
        n <= rest or (several << rest) >> n & window or (single << rest) >> n & window >> 1 for n in unused
    )


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences) for ``counts`` documents of each length.

    Branch and bound over the undominated completions of the largest document.
    A completion is used as often as the counts allow, so a step uses up a
    length. The first descent takes the best fit each time and is the first
    incumbent; a branch ends once its waste leaves no room for a packing with
    fewer sequences. The search ends after STEPS completions beyond a descent.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    least = -(-total // capacity)
    best, best_n = None, 1 << 62
    # Each step's completions still to come, how many were taken, and the step taken now.
    branches: list[list] = []
    waste = used = 0

    def place(filling: tuple[int, ...], copies: int) -> None:
        nonlocal waste, used
        for n in filling:
            counts[n] = counts.get(n, 0) - copies
            if not counts[n]:
                del counts[n]
        waste += copies * (capacity - sum(filling))
        used += copies

    def completions(largest: int) -> Iterator[tuple[int, ...]]:
        others = {n: c - (n == largest) for n, c in counts.items() if c > (n == largest)}
        return ((way, others) for way in fillings(capacity - largest, others))

    descend = True
    for _ in range(STEPS + 2 * capacity):
        if descend:
            if not counts:
                best, best_n = [b[3] for b in branches], used
                if best_n == least:
                    break
                descend = False
            else:
                largest = max(counts)
                branches.append([largest, completions(largest), 0, None])
                if len(branches) > KEPT:
                    # Made again on return, as tables of sums take room.
                    branches[-KEPT - 1][1] = None
        if not branches:
            break
        branch = branches[-1]
        if branch[3]:
            place(branch[3][0], -branch[3][1])
            branch[3] = None
        if branch[1] is None:
            branch[1] = islice(completions(branch[0]), branch[2], None)
        way, others = next(branch[1], (None, None))
        branch[2] += 1
        rest = capacity - branch[0] - sum(way or ())
        if way is None or waste + rest > (best_n - 1) * capacity - total:
            branches.pop()
            descend = False
        elif branch[2] > 1 and dominated(way, rest, others):
            descend = False
        else:
            filling = (branch[0], *way)
            copies = min(counts[n] // filling.count(n) for n in set(filling))
            place(filling, copies)
            branch[3] = (filling, copies)
            descend = waste <= (best_n - 1) * capacity - total
    return best


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Returns doc_id, piece,
    start, length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset, one row per piece. Null and empty texts are one end
    id. Rows that repeat a doc_id are packed as often as they occur. Other
    columns of ``docs`` are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, first, taken = [], 0, {}
    for filling, copies in pack_lengths(counts, capacity) if counts else []:
        offset = 0
        for n in filling:
            rank = taken.get(n, 0)
            places.append((n, rank, rank + copies, first - rank, offset))
            taken[n] = rank + copies
            offset += n
        first += copies
    plan = docs.sparkSession.createDataFrame(
        places, "length long, from_rank long, to_rank long, shift long, offset long"
    )
    ranked = with_running_total(
        pieces.withColumns({"place": F.xxhash64("doc_id", "piece"), "one": F.lit(1).cast("long")}),
        ["length"], "place", "one", "rank", F.pmod("place", F.lit(256)),
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= from_rank and rank < to_rank")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"
        )
    )


def word_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, root), word_tokenizer())
