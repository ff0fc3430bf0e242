"""Quality rules with an isolation forest on the statistics that the rules use.

One pass counts for each text what hand-written rules look at: words, symbols,
repeated lines and repeated word runs. A text that breaks a base rule fails. For the
rest, an isolation forest grown on labelled good texts tells how soon random splits set
a text apart: the shorter the path, the odder the text. The path length that still
passes is calibrated on labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scan import scan_texts
from eventide.llm.words import SPACES, byte_values, find_words, mix, text_buffers, window_hashes

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SHAPES = "n_capitals long, n_stops long"

_WORDS = byte_values(SPACES, lower=False)
_LINES = byte_values(b"\n", lower=False)


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


_SYMBOLS = _members(b"#*$%&|<>")
_CAPITALS = _members(bytes(range(ord("A"), ord("Z") + 1)))
_STOPS = _members(b".,;:!?")
_SPACES = _members(SPACES)
_CONTINUED = np.arange(256) & 0xC0 == 0x80  # bytes after the first of a UTF-8 character


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    places = np.flatnonzero(flags)
    return np.diff(np.searchsorted(places, offsets))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal one anywhere in ``keys``."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def count_statistics(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The statistics ``COUNTS`` and ``SHAPES`` of each text; all 0 for NULL and empty texts."""
    offsets, data = text_buffers(texts)
    words = find_words(offsets, data, _WORDS)
    per_text = np.diff(words.first)

    lines = find_words(offsets, data, _LINES)
    line_text = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    keys, line_text = mix(lines.hash + mix(line_text.astype(np.uint64)))[filled], line_text[filled]
    _, firsts = np.unique(keys, return_index=True)
    size = len(texts)

    hashes, whole = window_hashes(words, window)
    word_text = np.repeat(np.arange(size, dtype=np.uint64), per_text)
    begins = np.flatnonzero(whole)
    begins = begins[_repeated(hashes[begins] + mix(word_text[begins]))]
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + window, -1)
    return {
        "n_words": per_text,
        "word_chars": _per_text(~(_SPACES | _CONTINUED)[data], offsets),
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text, minlength=size) - np.bincount(line_text[firsts], minlength=size),
        "n_repeat_words": np.diff(np.searchsorted(np.flatnonzero(np.cumsum(cover[:-1]) > 0), words.first)),
        "n_capitals": _per_text(_CAPITALS[data], offsets),
        "n_stops": _per_text(_STOPS[data], offsets),
    }


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """The base rules: under 20 words, or over 30% of words in runs that repeat within the text."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as rates, one row for each text, so that length alone makes no text odd.

    Repeats are left to the base rules: good texts may quote a line twice.
    """
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack(
        [
            counts["n_symbols"] / words,
            counts["n_capitals"] / chars,
            counts["n_stops"] / words,
            counts["word_chars"] / words,
        ]
    )


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: at node ``i`` go left below ``split[i]`` on ``column[i]``; leaves have ``column`` -1."""

    column: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    roots: np.ndarray
    threshold: float

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean depth at which random splits leave each row alone."""
        total = np.zeros(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := np.flatnonzero(self.column[at] >= 0)).size:
                here = at[inner]
                below = rows[inner, self.column[here]] < self.split[here]
                at[inner] = np.where(below, self.left[here], self.right[here])
            total += self.length[at]
        return total / max(1, len(self.roots))


def _expected_depth(rows: int) -> float:
    """Mean depth of a leaf in a random binary tree over ``rows`` rows."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> Forest:
    """Grow isolation trees, each on a random sample of ``rows``.

    A split is drawn from the sample's range widened by a tenth at both ends, so that
    values beyond all of the sample can be set apart even where the sample is constant.
    """
    random = np.random.default_rng(seed)
    nodes: list[tuple[int, float, int, int, float]] = []
    spread = np.maximum(np.ptp(rows, axis=0), 1e-3) if len(rows) else np.ones(rows.shape[1])

    def grow(part: np.ndarray, depth: int, most: int) -> int:
        at = len(nodes)
        nodes.append((-1, 0.0, 0, 0, depth + _expected_depth(len(part))))
        if depth < most and len(part) > 1:
            column = int(random.integers(part.shape[1]))
            margin = 0.1 * spread[column]
            split = random.uniform(part[:, column].min() - margin, part[:, column].max() + margin)
            below = part[:, column] < split
            left, right = grow(part[below], depth + 1, most), grow(part[~below], depth + 1, most)
            nodes[at] = (column, split, left, right, 0.0)
        return at

    roots = []
    for _ in range(trees if len(rows) else 0):
        part = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
        roots.append(grow(part, 0, 2 * int(np.ceil(np.log2(max(2, len(part)))))))
    columns = [np.array(x) for x in zip(*nodes, strict=True)] if nodes else [np.zeros(0, int)] * 5
    return Forest(*columns, np.array(roots, int), -np.inf)


def fit_forest(rows: np.ndarray, good: np.ndarray, wrongly_failed: float = 0.003, seed: int = 7) -> Forest:
    """Grow on half of the good rows and calibrate on the rest and the bad rows.

    The threshold is the path length that parts good from bad with the fewest errors
    per class, but never one that fails more than ``wrongly_failed`` of the good rows.
    Without rows of both kinds there is nothing to tell apart, and every row passes.
    """
    half = np.random.default_rng(seed).permutation(len(rows)) % 2 == 0
    forest = grow_forest(rows[good & half], seed=seed)
    held, bad = np.sort(forest.path_length(rows[good & ~half])), np.sort(forest.path_length(rows[~good]))
    if not len(held) or not len(bad):
        return forest
    cuts = np.unique(np.concatenate([held, bad]))
    cuts = cuts[cuts <= held[int(wrongly_failed * len(held))]]
    errors = np.searchsorted(held, cuts) / len(held) + 1 - np.searchsorted(bad, cuts) / len(bad)
    best = cuts[errors <= errors.min() + 1e-12]
    return replace(forest, threshold=float((best[0] + best[-1]) / 2))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most_labels: int) -> DataFrame:
    """``text`` and ``label`` of about ``most_labels`` labelled documents, chosen by a hash of ``doc_id``.

    Rows without a label, and ids with contradicting ones, are left out. The chosen ids are few
    enough to be broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other")
    share = min(1.0, most_labels / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(known.where(drawn).drop("_other")), "doc_id")


def train_forest(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> Forest:
    """Fit the forest on the statistics of labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    ``most_labels`` bounds the labelled rows used, about, and so what reaches the driver.
    Texts that fail the base rules teach nothing and are left out.
    """
    chosen = labelled_texts(docs, labels, "quality", most_labels)
    known = scan_texts(chosen, "text", lambda: count_statistics, f"{COUNTS}, {SHAPES}")
    table = known.select("row.doc_id", "row.label", "found.*").toPandas().sort_values(["doc_id", "n_words"])
    counts = {c: table[c].to_numpy() for c in table.columns}
    judged = ~base_failed(counts["n_words"], counts["n_repeat_words"])
    return fit_forest(features(counts)[judged], (counts["label"] == 1)[judged])


def apply_quality_rules(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """Return ``row`` (the input row) and ``found``: the counts, ``path_length``, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail. Repeated rows are judged alike.
    """
    def judge(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = count_statistics(texts)
        failed = base_failed(counts["n_words"], counts["n_repeat_words"])
        length = forest.path_length(features(counts))
        return counts | {"path_length": length, "base_failed": failed, "kept": ~failed & (length >= forest.threshold)}

    fields = f"{COUNTS}, {SHAPES}, path_length double, base_failed boolean, kept boolean"
    return scan_texts(docs, text, lambda: judge, fields)
