"""Remove passages that stand more than once in a corpus, found by doubling the length compared.

Looking up every window of a corpus moves many times its size between machines. Instead the
work goes level by level. First each window names one part of half its length, the one with the
smallest hash, so equal windows name equal parts. Only windows whose part is repeated are then
compared at full length.

Documents travel in chunks of a few MB. A chunk sends each hash once, however often it has it, to
the task that counts it, and gets back one bit for each. So a passage that every document has
costs one entry for each chunk and not one for each document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import SPACES, Words, byte_values, find_words, slices, text_buffers, window_hashes
from eventide.session import materialize

_WORDS = byte_values(SPACES, lower=False)
_LAST = np.uint64((1 << 64) - 1)
_CHUNK = "chunk long, ids array<long>, ends array<long>, size long, data binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents with compressed text, under a random number each."""
    for batch in batches:
        for part, texts in slices(batch, batch.column("text"), 2 << 20):
            offsets, data = text_buffers(texts)
            row = {
                "chunk": uuid.uuid4().int >> 65,
                "ids": part.column("id").to_pylist(),
                "ends": offsets.tolist(),
                "size": len(data),
                "data": pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b"",
            }
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                 ("size", pa.int64()), ("data", pa.binary())]
            ))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, in about log ``width`` steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _named_parts(words: Words, length: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` words, the hash of the part each names, and the hashes of all named parts."""
    parts, whole = window_hashes(words, half)
    _, fits = window_hashes(words, length)
    if not len(fits):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    parts = np.where(whole, parts, _LAST)
    width = length - half + 1
    least = _slide(parts, width, np.minimum)
    # A part is named if some window that holds it has no smaller one.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), np.where(fits, least, 0), np.zeros(width - 1, np.uint64)])
    named = parts[parts == _slide(padded, width, np.maximum)]
    return np.flatnonzero(fits), least[fits], named


class _Chunk:
    """The words of a chunk and the repeated hashes it has heard of so far."""

    def __init__(self, row: dict, length: int, tasks: int):
        data = pa.decompress(row["data"], row["size"], "zstd", asbytes=True) if row["size"] else b""
        self.data = np.frombuffer(data, np.uint8)
        self.words = find_words(np.array(row["ends"], np.int64), self.data, _WORDS)
        self.tasks = tasks
        self.length = length
        self.answers: dict[int, dict[int, bytes]] = {}
        for answer in row.get("answers") or []:
            self.answers.setdefault(answer["level"], {})[answer["task"]] = answer["bits"]

    def _shares(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The distinct keys that each task counts, and whether the chunk itself has them twice."""
        distinct, counts = np.unique(keys, return_counts=True)
        task = (distinct % np.uint64(self.tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        edges = np.searchsorted(task[order], np.arange(self.tasks + 1))
        for number in np.flatnonzero(np.diff(edges)):
            share = order[edges[number] : edges[number + 1]]
            yield int(number), distinct[share], counts[share] > 1

    def _repeated(self, level: int, keys: np.ndarray) -> np.ndarray:
        """The keys that the answers of a level call repeated, in order."""
        found = [
            share[np.unpackbits(np.frombuffer(self.answers[level][task], np.uint8), count=len(share)).astype(bool)]
            for task, share, _ in self._shares(keys)
        ]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)

    def windows(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the windows still in question at a level, level 0 being the named parts."""
        starts, least, named = _named_parts(self.words, self.length, -(-self.length // 2))
        if level == 0:
            return starts, named
        left = starts[_among(least, self._repeated(0, named))]
        hashes, _ = window_hashes(self.words, self.length)
        return left, hashes[left]

    def questions(self, level: int) -> Iterator[dict]:
        for task, keys, twice in self._shares(self.windows(level)[1]):
            yield {"task": task, "keys": keys.tobytes(), "twice": np.packbits(twice).tobytes()}

    def covered(self) -> np.ndarray:
        """Which words lie in a window that is repeated."""
        starts, keys = self.windows(1)
        starts = starts[_among(keys, self._repeated(1, keys))]
        cover = np.zeros(len(self.words.hash) + 1, np.int64)
        cover[starts] += 1
        cover[starts + self.length] -= 1
        return np.cumsum(cover[:-1]) > 0


def _among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _ask(level: int, length: int, tasks: int) -> Callable:
    schema = pa.schema([("chunk", pa.int64()), ("task", pa.int32()), ("keys", pa.binary()), ("twice", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                asked = [{"chunk": row["chunk"]} | question for question in _Chunk(row, length, tasks).questions(level)]
                yield pa.RecordBatch.from_pylist(asked, schema)

    return run


def _answer(level: int) -> Callable:
    """Mark the keys that occur twice in what all chunks sent to this partition."""
    schema = pa.schema([("chunk", pa.int64()), ("level", pa.int32()), ("task", pa.int32()), ("bits", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, tasks, keys, twice = [], [], [], []
        for batch in batches:
            chunks += batch.column("chunk").to_pylist()
            tasks += batch.column("task").to_pylist()
            for one, flags in zip(batch.column("keys"), batch.column("twice"), strict=True):
                keys.append(np.frombuffer(one.as_py(), np.uint64))
                twice.append(np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=len(keys[-1])).astype(bool))
        if not keys:
            return
        ends = np.cumsum([len(k) for k in keys])[:-1]
        flags, everything = np.concatenate(twice), np.concatenate(keys)
        del keys, twice
        order = np.argsort(everything)
        same = np.diff(everything[order]) == 0
        flags[order[1:][same]] = True
        flags[order[:-1][same]] = True
        bits = [np.packbits(part).tobytes() for part in np.split(flags, ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunks), pa.array([level] * len(chunks), pa.int32()), pa.array(tasks, pa.int32()), pa.array(bits)],
            schema=schema,
        )

    return run


def _strip(length: int, tasks: int) -> Callable:
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                chunk = _Chunk(row, length, tasks)
                words, gone = chunk.words, chunk.covered()
                data, kept = chunk.data.tobytes(), []
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                for text, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    if removed[text]:
                        left = low + np.flatnonzero(~gone[low:high])
                        pieces = zip(words.start[left].tolist(), words.end[left].tolist(), strict=True)
                        kept.append(b" ".join([data[a:b] for a, b in pieces]))
                    else:
                        kept.append(b" ".join(data[row["ends"][text] : row["ends"][text + 1]].split()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(np.diff(words.first)), pa.array(removed),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    schema=schema,
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35, task_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_removed`` and ``kept_text`` for every row.

    A word (a run without white space) is removed if ``length`` consecutive words of its text that
    include it also start anywhere else, in another row or in the same text; all windows are judged on
    the input. ``kept_text`` has the other words with one space between them. So all copies of a passage
    go, repeated rows count as copies, and texts of fewer words stay whole. NULL and empty texts have no
    words. ``task_bytes`` is the text whose windows one task counts.
    """
    if length < 2:
        raise ValueError("a passage has at least two words")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    chunks = materialize(texts.mapInArrow(_pack, _CHUNK), "chunks")
    tasks = max(1, -(-(chunks.agg(F.sum("size")).first()[0] or 0) // task_bytes))
    answers = None
    for level in (0, 1):
        told = chunks if answers is None else _tell(chunks, answers)
        asked = told.mapInArrow(_ask(level, length, tasks), "chunk long, task int, keys binary, twice binary")
        found = asked.repartition(tasks, "task").mapInArrow(_answer(level), "chunk long, level int, task int, bits binary")
        found = materialize(found, "repeats")
        answers = found if answers is None else answers.unionByName(found)
    stripped = _tell(chunks, answers).mapInArrow(
        _strip(length, tasks), "id long, n_words long, n_removed long, kept_text string"
    )
    return stripped.withColumnRenamed("id", key)


def _tell(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each chunk with the answers to its questions, as many as it has hashes at most."""
    own = answers.groupBy("chunk").agg(F.collect_list(F.struct("level", "task", "bits")).alias("answers"))
    return chunks.join(own, "chunk", "left")
