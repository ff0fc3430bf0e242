"""Find and cut passages of benchmark texts that stand in training documents.

Each task indexes its own shard of documents (a few MB of text) in an FM-index and searches
all benchmark windows in it, so documents are never shuffled or compared in pairs. Words that
no benchmark text has can't be part of a match; only the runs between them are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.fm_index import FMIndex
from eventide.llm.scan import scan_texts
from eventide.llm.words import Words, byte_values, find_words, text_buffers

# Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z became lower case.
_SEPARATORS = bytes(b for b in range(128) if not (chr(b).isalnum()))
_WORDS = byte_values(_SEPARATORS, lower=True)


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of benchmark texts, by length, and the items that each stands in."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its place + 1
    windows: list[np.ndarray]  # for each length a table of symbols
    items: list[list[np.ndarray]]  # for each window the ids of its items


def make_phrases(ids: list[str | None], texts: list[str | None], size: int) -> Phrases:
    """Windows of ``size`` words; a text of fewer words, but not none, is one window."""
    words = find_words(*text_buffers(pa.array(texts, pa.string())), _WORDS)
    vocabulary, symbols = np.unique(words.hash, return_inverse=True)
    owners: dict[tuple[int, ...], set[str]] = {}
    for name, start, end in zip(ids, words.first[:-1], words.first[1:], strict=True):
        text = tuple((symbols[start:end] + 1).tolist())
        for at in range(max(1, len(text) - size + 1) if text else 0):
            owners.setdefault(text[at : at + size], set()).update([name] if name is not None else [])
    lengths = sorted({len(window) for window in owners})
    tables = [[w for w in owners if len(w) == length] for length in lengths]
    return Phrases(
        vocabulary,
        [np.array(table, np.int64) for table in tables],
        [[np.array(sorted(owners[w]), object) for w in table] for table in tables],
    )


def find_phrases(words: Words, phrases: Phrases) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield first word, length and item ids of each occurrence of a window in a shard's words."""
    if not len(phrases.vocabulary) or not len(words.hash):
        return
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[place] == words.hash, place + 1, 0)
    # Runs of known words within one text, at least as long as the shortest window.
    count = len(symbols)
    starts_text = np.zeros(count + 1, bool)
    starts_text[words.first[:-1]] = True
    known = symbols > 0
    begins = np.flatnonzero(known & (starts_text[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (starts_text[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = ends - begins >= phrases.windows[0].shape[1]
    begins, lengths = begins[long], (ends - begins)[long]
    if not len(begins):
        return
    # Each run is followed by one separator.
    spaced = np.cumsum(lengths + 1) - (lengths + 1)
    origin = np.arange(int(lengths.sum()) + len(lengths)) + np.repeat(begins - spaced, lengths + 1)
    text = symbols[np.minimum(origin, count - 1)]
    text[spaced + lengths] = 0
    index = FMIndex(text)
    for windows, items in zip(phrases.windows, phrases.items, strict=True):
        found, low, high = index.search(windows)
        positions, owner = index.locate(low, high)
        for position, window in zip(origin[positions].tolist(), found[owner].tolist(), strict=True):
            yield position, windows.shape[1], items[window]


def search_shard(texts: pa.Array, blocks: list[Broadcast]) -> dict[str, object]:
    """Columns ``n_words``, ``n_hit``, ``items`` and ``spans`` for each text of a shard."""
    offsets, data = text_buffers(texts)
    words = find_words(offsets, data, _WORDS)
    cover = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for block in blocks:
        for first, length, names in find_phrases(words, block.value):
            cover[first] += 1
            cover[first + length] -= 1
            if len(names):
                items[int(np.searchsorted(words.first, first, "right")) - 1].update(names)
    hit = np.cumsum(cover[:-1]) > 0
    spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    if hit.any():
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        for text in np.flatnonzero(np.add.reduceat(np.append(hit, False), words.first[:-1]) > 0):
            low, high = words.first[text], words.first[text + 1]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[low:high].astype(np.int8), [0]])))
            for begin, end in zip(edges[::2] + low, edges[1::2] + low - 1, strict=True):
                places = characters[[words.start[begin], words.end[end]]] - characters[offsets[text]]
                spans[text].append({"start": int(places[0]), "end": int(places[1])})
    return {
        "n_words": np.diff(words.first),
        "n_hit": np.diff(np.searchsorted(np.flatnonzero(hit), words.first)),
        "items": [sorted(names) for names in items],
        "spans": spans,
    }


def share_benchmark(benchmark: DataFrame, size: int, block_bytes: int) -> list[Broadcast]:
    """Broadcast the windows of all benchmark texts, in blocks of about ``block_bytes`` of text each."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    shared = []
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        phrases = make_phrases(part["item_id"].tolist(), part["text"].tolist(), size)
        shared.append(benchmark.sparkSession.sparkContext.broadcast(phrases))
    return shared


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``row`` (the input row) and ``found``: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. A document word is hit if it lies in any occurrence of
    ``size`` consecutive words of an item, or of a whole shorter item. ``items`` are the ids of items
    with such windows, as sorted text; items without an id are found but not named. ``spans`` are the
    hit passages as merged character ranges. NULL and empty texts have no words; repeated rows are
    treated alike; without benchmark texts nothing is hit.
    """
    blocks = share_benchmark(benchmark, size, block_bytes)
    fields = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
    return scan_texts(docs, text, lambda: lambda texts: search_shard(texts, blocks), fields)


def cut_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``row`` and ``found.text``: each text without its benchmark passages.

    A cut leaves a line break. Texts are searched again after a cut, so that none of what is left
    joins into a new match. Texts without matches, NULL included, stay as they are.
    """
    blocks = share_benchmark(benchmark, size, block_bytes)

    def cut(texts: pa.Array) -> dict[str, object]:
        result = texts.to_pylist()
        open_texts = list(range(len(texts)))
        while open_texts:
            found = search_shard(pa.array([result[i] for i in open_texts], pa.string()), blocks)["spans"]
            for at, spans in zip(open_texts, found, strict=True):
                for span in reversed(spans):
                    result[at] = result[at][: span["start"]] + "\n" + result[at][span["end"] :]
            open_texts = [at for at, spans in zip(open_texts, found, strict=True) if spans]
        return {"text": result}

    return scan_texts(docs, text, lambda: cut, "text string")
