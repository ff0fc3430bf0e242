"""Near-duplicate documents by compressed MinHash registers (HyperMinHash) and exact confirmation.

1. Each text becomes its set of five-word shingles. A sketch of 256 registers keeps the smallest
   hash of each bucket as leading-zero count and ten more bits, and each band of neighbouring
   registers gives a key. Texts with equal sets go on as one.
2. Texts that share a band key are linked to the bucket's lowest id, never to each other, and the
   connected groups are the only places where near-duplicates can be.
3. Within a group, the corrected estimate of the sketches picks the pairs whose full sets are
   compared. A group too large for one task is compared in blocks.
4. Connected components of the confirmed links are the result.

Bands are as wide as the least similarity allows: two texts that just reach it share no band with a
chance of at most 1 in 10,000, and most have other links to the same component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scan import scan_texts
from eventide.llm.words import SPACES, byte_values, find_words, mix, slices, text_buffers, window_hashes
from eventide.operators.graph import connected_components
from eventide.session import checkpoint_root

SHINGLE = 5
REGISTERS = 256
WIDEST_BAND = 8
MANTISSA_BITS = 10

_WORDS = byte_values(SPACES, lower=True)
_EMPTY = np.uint64((1 << 64) - 1)
_SALTS = mix(np.arange(1, 9, dtype=np.uint64) << np.uint64(20))
_BUCKET_SALTS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(40))
_BAND_SALTS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(50))
_PLACE_FACTORS = mix(np.arange(1, WIDEST_BAND + 1, dtype=np.uint64) << np.uint64(30)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = find_words(*text_buffers(texts), _WORDS)
    hashes, _ = window_hashes(words, SHINGLE)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= SHINGLE:
            sets.append(np.unique(hashes[low : high - SHINGLE + 1]))
        else:
            whole = np.full(min(1, high - low), high - low, np.uint64)
            for word in words.hash[low:high]:
                whole = mix(whole * np.uint64(31) + word)
            sets.append(whole)
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty: leading zeros and mantissa of each bucket's minimum.

    Hashes fall into buckets. Buckets that stay empty are filled from up to eight further rounds
    with new hashes, and at last from all shingles, so that small sets fill every register too and
    two sets agree in a register with the chance of their similarity.
    """
    low = np.full(REGISTERS, _EMPTY)
    bucket = np.uint64(REGISTERS - 1)
    # Of several values given to one bucket the last stays: here the smallest.
    low[(shingles & bucket)[::-1]] = shingles[::-1] >> np.uint64(8)
    if (low == _EMPTY).any():
        rounds = np.sort(mix(shingles ^ _SALTS[:, None]), axis=1)[::-1, ::-1].ravel()
        more = np.full(REGISTERS, _EMPTY)
        more[rounds & bucket] = rounds >> np.uint64(8)
        low = np.where(low == _EMPTY, more, low)
        for empty in np.flatnonzero(low == _EMPTY):
            low[empty] = mix(shingles ^ _BUCKET_SALTS[empty]).min() >> np.uint64(8)
    # A float holds just that: its exponent counts leading zeros, its first bits are the mantissa.
    bits = np.maximum(low, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def band_width(percent: int, missed: float = 1e-4) -> int:
    """The most registers in a band with which texts of ``percent`` similarity share none with a chance of ``missed``."""
    for width in range(WIDEST_BAND, 1, -1):
        if (1 - (percent / 100) ** width) ** (REGISTERS // width) <= missed:
            return width
    return 1


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key for each band of ``width`` registers; what is left after the last whole band has none."""
    bands = registers[: len(registers) // width * width].reshape(-1, width).astype(np.uint64)
    return mix(bands @ _PLACE_FACTORS[:width] + _BAND_SALTS[: len(bands)]).view(np.int64)


def estimate_similarity(equal: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what compression makes equal by chance.

    Two unrelated minima meet in one cell of the compressed scale with a chance of the cell's
    relative width, 1 / (2 ln 2) mantissa steps on average, times ``a b / (a + b) ** 2``.
    """
    chance = 0.7213 / (1 << MANTISSA_BITS) * size * sizes / (size + sizes) ** 2
    return (equal - chance) / (1 - chance)


def _describe(texts: pa.Array, width: int) -> dict[str, object]:
    sets = shingle_sets(texts)
    return {
        "n_shingles": [len(s) for s in sets],
        "print_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "print_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "bands": [band_keys(sketch(s), width) if len(s) else [] for s in sets],
    }


def find_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links of at least ``percent`` similarity that connect every component of the sets.

    Walks from set to set: whatever is linked leaves the pool, so a large group of copies takes
    few comparisons.
    """
    sketches = np.array([sketch(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    pool = np.arange(len(sets))
    while len(pool):
        reached, pool = [pool[0]], pool[1:]
        while reached and len(pool):
            at = reached.pop()
            near = 100 * np.minimum(sizes[pool], sizes[at]) >= percent * np.maximum(sizes[pool], sizes[at])
            equal = (sketches[pool[near]] == sketches[at]).mean(axis=1)
            # Six standard errors of the estimate below the limit.
            close = estimate_similarity(equal, sizes[at], sizes[pool[near]]) >= percent / 100 - 6 * 0.5 / REGISTERS**0.5
            near = np.flatnonzero(near)[close]
            if not len(near):
                continue
            others = np.concatenate([sets[i] for i in pool[near]])
            place = np.minimum(np.searchsorted(sets[at], others), sizes[at] - 1)
            ends = np.cumsum(sizes[pool[near]])
            common = np.add.reduceat(sets[at][place] == others, ends - sizes[pool[near]], dtype=np.int64)
            linked = near[100 * common >= percent * (sizes[at] + sizes[pool[near]] - common)]
            yield from ((int(at), int(other)) for other in pool[linked])
            reached.extend(pool[linked])
            pool = np.delete(pool, linked)


def _confirm(percent: int):
    """Compare the texts of each block; a partition's rows come sorted by block."""

    def links(ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs = [(ids[a], ids[b]) for a, b in find_links(sets, percent)]
        if pairs:
            columns = [pa.array(side, pa.int64()) for side in zip(*pairs, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in batches:
            for part, texts in slices(batch, batch.column("text")):
                blocks = zip(*(part.column(c).to_pylist() for c in ("group", "piece_a", "piece_b")), strict=True)
                rows = zip(blocks, part.column("id").to_pylist(), shingle_sets(texts), strict=True)
                for block, key, shingles in rows:
                    if block != current:
                        yield from links(ids, sets)
                        current, ids, sets = block, [], []
                    ids.append(key)
                    sets.append(shingles)
        yield from links(ids, sets)

    return run


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85, block_shingles: int = 2_000_000
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are runs without white space, A-Z read as a-z. Two texts are linked if their shingle sets
    have ``percent`` of their union in common; a component is named after its smallest key, which is
    the one ``kept``. Texts without words, NULL included, are linked to nothing. Rows that repeat a key
    count as one document with several texts. Rows without a key stay alone: their component is NULL
    and they are kept. ``block_shingles`` bounds what a task compares at once; larger groups are cut
    into pieces and every two pieces meet in a block.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    width = band_width(percent)
    fields = "n_shingles long, print_a long, print_b long, bands array<long>"
    described = scan_texts(texts, "text", lambda: lambda t: _describe(t, width), fields)
    described = described.select("row.id", "found.*").checkpoint()

    prints = ["n_shingles", "print_a", "print_b"]
    distinct = (
        described.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*prints)
        .agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"))
    )
    keys = distinct.select("id", F.explode("bands").alias("band"))
    firsts = keys.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("ids")).where("ids > 1")
    groups = connected_components(keys.join(firsts, "band").where("id != first"), "id", "first")

    members = distinct.select("id", "n_shingles").join(groups, distinct["id"] == groups["node"]).drop("node")
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    pieces = F.ceil(2 * F.col("total") / F.lit(block_shingles)).cast("int")
    placed = members.join(totals.where(F.col("total") > block_shingles), "component", "left").withColumn(
        "pieces", F.when(F.col("total").isNull(), 1).otherwise(pieces)
    )
    mine = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    blocks = (
        placed.withColumn("mine", mine)
        .withColumn("other", other)
        .where("pieces = 1 OR mine != other")
        .select(
            "id",
            F.col("component").alias("group"),
            F.least("mine", "other").alias("piece_a"),
            F.greatest("mine", "other").alias("piece_b"),
        )
    )
    dealt = texts.join(blocks, "id").repartition("group", "piece_a", "piece_b")
    confirmed = dealt.sortWithinPartitions("group", "piece_a", "piece_b").mapInArrow(_confirm(percent), "a long, b long")
    components = connected_components(confirmed, "a", "b")

    named = distinct.join(components, distinct["id"] == components["node"], "left").select(
        *prints, F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return described.join(named, prints, "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
