"""Join texts whose sets of word n-grams overlap: tiles of similar size, bit signatures, exact confirmation.

1. Each text becomes its set of n-grams. Texts with equal sets go on as one.
2. Sets are dealt into tiles. A tile belongs to a band of sizes. For a band, all n-grams are split into
   more parts than two linked sets can differ in, so linked sets agree in at least one whole part, and the
   tile's key is that part's content. Sets that share no tile can't be linked.
3. A signature of 512 bits holds the parity of the n-grams that fall on each bit. Sets differ in at least as
   many n-grams as their signatures differ in bits, which bounds their overlap from above. Only pairs
   within that bound have their full sorted sets intersected.
4. In each tile, all sets are first compared with the tile's first one. In tiles that this leaves in several
   components, each set is then compared with the closest one of another component, and at last all pairs
   across components are. So a large group of copies costs its size and not its square.

Large sets would have thousands of parts. They use the first 40 alone, which two linked sets all miss with a
chance below 1 in 10 million; for smaller sets the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.scan import scan_texts
from eventide.llm.words import SPACES, byte_values, find_words, mix, slices, text_buffers, window_hashes
from eventide.operators.graph import connected_components
from eventide.session import materialize

MOST_PARTS = 40
SIGNATURE_BITS = 512
_LONGS = SIGNATURE_BITS // 64

_WORDS = byte_values(SPACES, lower=True)
_PLACE, _CONTENT, _TILE = mix(np.arange(1, 4, dtype=np.uint64) << np.uint64(35))

# Sizes from one edge up to the next form a band.
BAND_EDGES = [1]
while BAND_EDGES[-1] < 1 << 40:
    BAND_EDGES.append(max(BAND_EDGES[-1] + 1, BAND_EDGES[-1] * 3 // 2))
BAND_EDGES = np.array(BAND_EDGES)


def ngram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    words = find_words(*text_buffers(texts), _WORDS)
    windows, _ = window_hashes(words, length)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= length:
            sets.append(np.unique(windows[low : high - length + 1]))
        else:
            whole = np.full(min(1, high - low), high - low, np.uint64)
            for word in words.hash[low:high]:
                whole = mix(whole * np.uint64(31) + word)
            sets.append(whole)
    return sets


def most_apart(sizes: np.ndarray, band: np.ndarray, percent: int) -> np.ndarray:
    """In how many n-grams a set can differ from one it is linked to, if neither is larger than the band."""
    largest = BAND_EDGES[band + 1] - 1
    return np.minimum((100 - percent) * 2 * largest // (100 + percent), (100 - percent) * sizes // percent)


def part_counts(band: np.ndarray, percent: int) -> np.ndarray:
    """Into how many parts a band's n-grams are split: an eighth more than sets can differ in, as some stay empty."""
    needed = most_apart(BAND_EDGES[band + 1], band, percent) + 1
    return needed + needed // 8


def tile_keys(
    grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray, band: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tile keys of sets in one band each, as pairs of arrays: the owner and the key.

    ``grams`` holds the n-grams of all sets and ``owner`` the number of the set each belongs to. Empty parts
    give no key, since most sets agree in them. If that leaves a set no more parts than it can differ in, it is
    dealt anew; whichever of two linked sets has enough first, the other was dealt in the same way.
    """
    sets, needed = len(sizes), most_apart(sizes, band, percent) + 1
    parts = part_counts(band, percent).astype(np.uint64)
    for deal in count(1):
        place = mix(grams ^ mix(np.array([deal], np.uint64) ^ _PLACE)) % parts[owner]
        used = place < MOST_PARTS
        slot = owner[used] * MOST_PARTS + place[used].astype(np.int64)
        content = np.zeros(sets * MOST_PARTS, np.uint64)
        np.add.at(content, slot, mix(grams[used] ^ _CONTENT))
        filled = np.zeros(sets * MOST_PARTS, bool)
        filled[slot] = True
        slot = np.flatnonzero(filled)
        label = (band[slot // MOST_PARTS] * MOST_PARTS + slot % MOST_PARTS).astype(np.uint64) * np.uint64(1 << 20) + np.uint64(deal)
        yield slot // MOST_PARTS, mix(content[slot] + mix(label ^ _TILE))
        enough = (filled.reshape(sets, MOST_PARTS).sum(axis=1) >= needed) | (parts > MOST_PARTS)
        again = ~enough[owner]
        if not again.any():
            return
        grams, owner = grams[again], owner[again]


def _describe(texts: pa.Array, length: int, percent: int) -> dict[str, object]:
    sets = ngram_sets(texts, length)
    sizes = np.array([len(s) for s in sets], np.int64)
    grams = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    bits = np.bincount(owner * SIGNATURE_BITS + (grams & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64), minlength=len(sets) * SIGNATURE_BITS)
    signature = np.packbits((bits & 1).astype(bool)).view(np.int64)

    band = np.searchsorted(BAND_EDGES, sizes, "right") - 1
    last = np.searchsorted(BAND_EDGES, 100 * sizes // percent, "right") - 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    while len(sets) and (joins := (band <= last) & (sizes > 0)).any():
        # With a single part, only equal sets are linked, and those are one already.
        mine = (joins & (part_counts(band, percent) > 1))[owner]
        if mine.any():
            found.extend(tile_keys(grams[mine], owner[mine], sizes, band, percent))
        band = np.where(joins, band + 1, band)
    owners, keys = (np.concatenate(side) for side in zip(*found, strict=True))
    order = np.argsort(owners, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sets)))])
    return {
        "n_ngrams": sizes,
        "print_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "print_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "signature": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * _LONGS, signature),
        "tiles": pa.ListArray.from_arrays(ends.astype(np.int32), keys[order].view(np.int64)),
    }


def _may_link(percent: int) -> Column:
    """Whether sizes and signatures of a pair's sets ``x`` and ``y`` leave room for enough overlap."""
    apart = sum(F.bit_count(F.col("x.signature")[i].bitwiseXOR(F.col("y.signature")[i])) for i in range(_LONGS))
    x, y = F.col("x.n_ngrams"), F.col("y.n_ngrams")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * apart <= (100 - percent) * (x + y))


def _compare_rest(percent: int, nearest: bool):
    """Pairs of different components within each block of a tile that their signatures don't rule out.

    With ``nearest``, each set is paired only with the one whose signature is closest to its own.
    """

    def pairs(block: list[tuple]) -> Iterator[pa.RecordBatch]:
        node, component, size = (np.array([row[i] for row in block], np.int64) for i in range(3))
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        signature = np.array([row[3] for row in block], np.int64).view(np.uint64)
        for i in range(len(block)):
            rest = slice(0 if nearest else i + 1, None)
            apart = np.bitwise_count(signature[rest] ^ signature[i]).sum(axis=-1, dtype=np.int64)
            near = (component[rest] != component[i]) & ((100 + percent) * apart <= (100 - percent) * (size[rest] + size[i]))
            near &= 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
            if near.any():
                others = node[rest][near]
                others = others[[apart[near].argmin()]] if nearest else others
                yield pa.RecordBatch.from_arrays([np.minimum(others, node[i]), np.maximum(others, node[i])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, []
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("tile", "piece_a", "piece_b")), strict=True)
            rows = zip(*(batch.column(c).to_pylist() for c in ("node", "component", "n_ngrams", "signature")), strict=True)
            for place, row in zip(places, rows, strict=True):
                if place != current:
                    yield from pairs(block)
                    current, block = place, []
                block.append(row)
        yield from pairs(block)

    return run


def _intersect(length: int, percent: int):
    """Pairs ``a``, ``b`` that are linked. The text of ``a`` comes first, then those to compare with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for batch in batches:
            for part, texts in slices(batch, batch.column("text"), 1 << 20):
                linked = []
                for a, b, grams in zip(part.column("a").to_pylist(), part.column("b").to_pylist(), ngram_sets(texts, length), strict=True):
                    if b is None:
                        first = grams
                        continue
                    place = np.minimum(np.searchsorted(first, grams), len(first) - 1)
                    common = int((first[place] == grams).sum())
                    if 100 * common >= percent * (len(first) + len(grams) - common):
                        linked.append((a, b))
                if linked:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*linked, strict=True)], ["a", "b"])

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, texts: DataFrame, length: int, percent: int, together: int = 500) -> DataFrame:
    """The stored ``pairs`` whose full sets overlap enough. Up to about ``together`` texts meet the same one in a task."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(sets.select("node", "source"), "node")
    if pairs.count() <= 500_000:  # two texts each, with 16 bytes a text
        wanted = F.broadcast(wanted)
    found = materialize(texts.join(wanted, "source").groupBy("node").agg(F.first("text").alias("text")), "texts")
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / together).alias("shares"))
    dealt = pairs.join(shares, "a").withColumn("share", F.pmod(F.hash("b"), F.col("shares")))
    firsts = dealt.select("a", "share").distinct().withColumn("b", F.lit(None).cast("long"))
    rows = firsts.join(found, F.col("a") == F.col("node")).unionByName(dealt.drop("shares").join(found, F.col("b") == F.col("node")))
    rows = rows.select("a", "share", "b", "text").repartition("a", "share").sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())
    return materialize(rows.mapInArrow(_intersect(length, percent), "a long, b long"), "links")


def _open_tiles(placed: DataFrame, sets: DataFrame, block: int) -> DataFrame:
    """Members of the tiles that hold several components, sorted by tile; every two pieces of a large tile meet in a block."""
    split = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = (
        placed.join(split.select("tile"), "tile")
        .join(sets.select("node", "n_ngrams", "signature"), "node")
        .withColumn("pieces", F.when(F.col("members") <= block, 1).otherwise(F.ceil(2 * F.col("members") / block).cast("int")))
        .withColumn("mine", F.pmod(F.hash("node"), "pieces"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .where("pieces = 1 OR mine != other")
        .withColumns({"piece_a": F.least("mine", "other"), "piece_b": F.greatest("mine", "other")})
    )
    place = ["tile", "piece_a", "piece_b"]
    return members.select(*place, "node", "component", "n_ngrams", "signature").repartition(*place).sortWithinPartitions(*place)


def _merge_components(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """``grouped`` after further links, which only join components: so the graph is one of components, not of nodes."""
    ends = links
    for end in ("a", "b"):
        place = grouped.select(F.col("node").alias(end), F.col("component").alias("_c"))
        ends = ends.join(place, end, "left").withColumn(end, F.coalesce("_c", end)).drop("_c")
    merged = connected_components(ends, "a", "b").select(F.col("node").alias("old"), F.col("component").alias("new"))
    # A node that had no link before is its own component.
    nodes = grouped.select("node", F.col("component").alias("old"))
    alone = merged.join(grouped, F.col("old") == F.col("node"), "left_anti").select(F.col("old").alias("node"), "old")
    return nodes.unionByName(alone).join(merged, "old", "left").select("node", F.coalesce("new", "old").alias("component"))


def join_similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 4, percent: int = 85, block: int = 4096
) -> DataFrame:
    """Return ``key``, ``n_ngrams`` and ``component_id`` for every row.

    Words are runs without white space, A-Z read as a-z. Two texts are linked if their sets of ``length``-word
    n-grams have at least ``percent`` of their union in common; a component is named after its smallest key.
    A text of fewer words is one n-gram. Texts without words, NULL included, are linked to nothing. Each row
    counts for itself, also if rows repeat a key; rows without one take part, and a component of such rows
    alone is named NULL. Other columns are not read. ``block`` bounds the sets of a tile that one task compares
    with each other; larger tiles are cut into pieces, and every two pieces meet.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100; less alike sets have too few n-grams in common for tiles")
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    texts = texts.withColumn("source", F.xxhash64("id", "text"))
    fields = "n_ngrams long, print_a long, print_b long, signature array<long>, tiles array<long>"
    described = scan_texts(texts, "text", lambda: lambda t: _describe(t, length, percent), fields)
    described = materialize(described.select("row.id", "row.source", "found.*"), "described")

    prints = ["n_ngrams", "print_a", "print_b"]
    same = [F.first(c).alias(c) for c in ("signature", "tiles")]
    sets = described.where("n_ngrams > 0").groupBy(*prints).agg(F.min("id").alias("id"), F.min("source").alias("source"), *same)
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    keys = sets.select("node", F.explode("tiles").alias("tile"))
    tiles = keys.groupBy("tile").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = materialize(keys.join(tiles, "tile"), "tiles")
    signed = F.struct("n_ngrams", "signature")
    pairs = shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(sets.select(F.col("node").alias("a"), signed.alias("x")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), signed.alias("y")), "b").where(_may_link(percent))
    links = _confirm(materialize(pairs.select("a", "b"), "pairs"), sets, texts, length, percent)
    grouped = materialize(connected_components(links, "a", "b"), "grouped")

    component = F.coalesce("component", "node").alias("component")
    for nearest in (True, False):
        rest = _open_tiles(shared.join(grouped, "node", "left").select("tile", "node", "members", component), sets, block)
        rest = materialize(rest.mapInArrow(_compare_rest(percent, nearest), "a long, b long").distinct(), "rest")
        if not rest.isEmpty() and not (links := _confirm(rest, sets, texts, length, percent)).isEmpty():
            grouped = materialize(_merge_components(grouped, links), "grouped")

    named = sets.select(*prints, "id", "node").join(grouped, "node", "left").select(*prints, "id", component)
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(lowest, "component").select(*prints, "component_id")
    result = described.select("id", *prints).join(named, prints, "left")
    alone = F.when(F.col("n_ngrams") == 0, F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(key), "n_ngrams", alone.alias("component_id"))
