"""The n-gram join against a comparison of all pairs, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from eventide.llm import ngram_join


def texts():
    """Families of near copies at many similarities and lengths, and odd rows. All made up for the test."""
    chance = random.Random(11)

    def word():
        return "".join(chance.choices("abcdeiounrst", k=5))

    rows = []
    for length in (4, 5, 9, 10, 11, 16, 30, 60, 90, 200, 700):
        for _ in range(3):
            base = [word() for _ in range(length)]
            rows.append(" ".join(base))
            for changes in (0, 1, 1, 2, 3, 5, 8):
                near = list(base)
                for _ in range(min(changes * (1 + length // 150), length // 3)):
                    near[chance.randrange(length)] = word()
                rows.append(" ".join(near[: length - changes % 2]).upper())
    shared = " ".join(word() for _ in range(80))
    rows += [f"{shared} {' '.join(word() for _ in range(n))}" for n in (1, 5, 9, 12, 13, 14, 15, 20, 25, 30, 40, 60)]
    rows += [None, "", " \t\n", "one", "ONE", "one two", "one two", "la " * 50, "la " * 51, "Ä b c d", "ä b c d"]
    chance.shuffle(rows)
    return [*enumerate(rows), (None, rows[0]), (3, "another text under a used key"), (None, "text without a key")]


def grams(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def all_pairs(rows, percent):
    sets = [grams(text) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group[top(i)] = top(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            lowest[top(i)] = min(key, lowest.get(top(i), key))
    return Counter((key, len(sets[i]), lowest.get(top(i))) for i, (key, _) in enumerate(rows))


def test_components_equal_those_of_all_pairs(spark):
    rows = texts()
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, component_id string, node int")
    for percent, block in ((85, 4096), (70, 4)):  # the second cuts tiles into pieces
        found = ngram_join.join_similar_texts(docs.repartition(3), percent=percent, block=block).collect()
        assert Counter(map(tuple, found)) == all_pairs(rows, percent)
    assert ngram_join.join_similar_texts(docs.limit(0)).isEmpty()


def test_linked_sets_share_a_tile():
    chance = np.random.default_rng(3)
    for size in (7, 8, 13, 20, 45, 150, 240, 900, 5000):
        for _ in range(40):
            apart = 15 * size // 100  # so many of the first set's n-grams are missing in the second
            one = chance.integers(0, 1 << 63, size, dtype=np.uint64)
            keys = []
            band = np.searchsorted(ngram_join.BAND_EDGES, [size], "right") - 1
            for grams_of in (one, one[apart:]):
                made = ngram_join.tile_keys(grams_of, np.zeros(len(grams_of), np.int64), np.array([len(grams_of)]), band, 85)
                keys.append(np.concatenate([key for _, key in made]))
            assert np.isin(*keys).any()


def test_close_signatures_may_differ_in_their_sign_bits():
    places = {name: [0, 0] for name in ("tile", "piece_a", "piece_b")}
    sets = {"node": [5, 7], "component": [5, 7], "n_ngrams": [40, 40], "signature": [[0] * 8, [1 - (1 << 63)] + [0] * 7]}
    block = pa.RecordBatch.from_pydict(places | sets)
    for nearest in (True, False):
        found = [tuple(row.values()) for made in ngram_join._compare_rest(85, nearest)([block]) for row in made.to_pylist()]
        assert set(found) == {(5, 7)}
