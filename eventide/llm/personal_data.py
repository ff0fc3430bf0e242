"""Find personal data by patterns and by a conditional random field over word shapes.

The patterns find addresses, card and phone numbers of the usual forms. The tagger, a
linear-chain conditional random field trained on a small labelled table, adds what they miss,
such as keys, passwords and numbers written another way. It decodes runs of words that have a digit,
``@`` or ``=`` or stand after a name such as ``password:``, all of a batch together; other words are
outside by definition. What it calls a card must pass the same checksum as what the pattern finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.personal_data_examples import EXAMPLES
from eventide.llm.scan import scan_texts
from eventide.llm.words import SPACES, byte_values, find_words, text_buffers

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = "outside"


def _luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(match: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", match)


_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# For each kind: the pattern, all characters a match can have, a character and a number of digits that
# it must have, and what else must hold. A match lies within a run of its characters, so only runs are searched.
# Long runs take time in proportion: the part of an address before the @ is read once, with or without the rest,
# and no IP address is tried from within a number.
_PATTERNS = {
    "email": (
        rb"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?", _LETTERS + b"0123456789._%+-@", b"@", 0,
        lambda m: b"@" in m,
    ),
    "ip": (
        rb"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", b"0123456789.", b".", 4,
        lambda m: all(len(part) <= 3 and int(part or b"0") <= 255 for part in (p.lstrip(b"0") for p in m.split(b"."))),
    ),
    "card": (rb"[0-9]([\x20-]?[0-9])+", b"0123456789 -", b"", 14, lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (rb"\+[0-9][\x20().0-9-]+[0-9]", b"0123456789 ().-+", b"+", 10, lambda m: 10 <= len(_digits(m)) <= 15),
}
_RUNS = {
    kind: (re.compile(p), byte_values(bytes(b for b in range(256) if b not in chars), False), sign, least, valid)
    for kind, (p, chars, sign, least, valid) in _PATTERNS.items()
}


def _counts(data: np.ndarray, wanted: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[np.frombuffer(wanted, np.uint8)] = True
    return np.concatenate([[0], np.cumsum(flags[data])])


def find_patterns(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int, str]]:
    """Yield text, first byte, end and kind of every match; places count from the first text."""
    content, digits = data.tobytes(), _counts(data, b"0123456789")
    for kind, (pattern, values, sign, least, valid) in _RUNS.items():
        runs = find_words(offsets, data, values, hashed=False)
        likely = digits[runs.end] - digits[runs.start] >= least
        if sign:
            signs = np.flatnonzero(data == sign[0])
            likely &= np.searchsorted(signs, runs.end) > np.searchsorted(signs, runs.start)
        for run in np.flatnonzero(likely):
            start, end = int(runs.start[run]), int(runs.end[run])
            for match in pattern.finditer(content[start:end]):
                if valid(match[0]):
                    text = int(np.searchsorted(runs.first, run, "right")) - 1
                    yield text, start + match.start(), start + match.end(), kind


def _shape(word: str) -> str:
    """Runs of capitals as A, small letters as a, digits as 9; other characters as they are."""
    return re.sub(r"9+", "9", re.sub(r"a+", "a", re.sub(r"A+", "A", re.sub(
        r"[^\W\d_A-Z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", word))))))[:12]


# Names of secrets. A secret may follow after a colon or an equals sign, in the same word or the next.
_SECRET_NAME = re.compile(
    r"(?:^|[^a-z])(?:password|passwd|pwd|passphrase|passcode|secret|token|credentials|(?:api|access|private)[_-]?key)[\"']?$"
)


def _named_secret(before: str, word: str) -> int:
    """How many words after this one a secret stands that it names: 0 or 1, or -1 if it names none."""
    name, value = re.split("[:=]+", word, maxsplit=1)
    return int(not value) if _SECRET_NAME.search((name or before).lower()) else -1


def word_features(before: str, word: str, after: str, named: bool = False) -> list[str]:
    """What the tagger sees of a word: its shape, digits, length, the shapes beside it and if it is named a secret."""
    core = word.strip(".,;:()\"'")
    digits, length = sum(c.isdigit() for c in core), len(core)
    mixed = digits > 2 and any(c.isalpha() for c in core)
    signs = "".join(sorted({c for c in core if not c.isalnum()}))[:4]
    return [
        "any", f"shape {_shape(core)}", f"digits {min(digits, 17)}", f"length {min(length // 4, 6)}",
        f"mixed {mixed} {length // 8 > 0} {length // 16 > 0}", f"signs {signs}", f"opens {word[:1] if not word[:1].isalnum() else ''}",
        f"before {_shape(before)[:3]}", f"after {_shape(after)[:3]}", f"caps {core.isupper() and mixed}",
        f"name {re.split('[^a-z]', core)[0] if '=' in core else ''}", f"named {named}", f"named {named} {min(length // 4, 6)}",
    ]


@dataclass(frozen=True)
class Tagger:
    """Weights of a linear-chain conditional random field; state 0 is ``outside``."""

    states: tuple[str, ...]
    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, runs: Sequence[Sequence[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """State scores of every word of every run, padded to the longest, and which words are real."""
        sizes = np.array([len(run) for run in runs])
        real = np.arange(sizes.max(initial=0)) < sizes[:, None]
        table = np.zeros((*real.shape, len(self.states)))
        table[real] = [
            self.emit[[self.features[f] for f in word if f in self.features]].sum(axis=0) for run in runs for word in run
        ]
        return table, real

    def decode(self, runs: Sequence[Sequence[list[str]]]) -> list[np.ndarray]:
        """The likeliest states of each run (Viterbi), from outside to outside, all runs in step."""
        scores, real = self.scores(runs)
        best = scores[:, 0] + self.move[0]
        came = np.zeros(scores.shape, np.int64)
        for at in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.move
            came[:, at] = ways.argmax(axis=1)
            best = np.where(real[:, at, None], ways.max(axis=1) + scores[:, at], best)
        states = np.zeros(real.shape, np.int64)
        state, rows = (best + self.move[:, 0]).argmax(axis=1), np.arange(len(runs))
        for at in range(scores.shape[1] - 1, -1, -1):
            states[:, at] = state
            state = np.where(real[:, at], came[rows, at, state], state)
        return [row[mask] for row, mask in zip(states, real, strict=True)]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _marked(word: str) -> bool:
    return bool(re.search(r"[0-9@=]", word))


def _labelled_runs(lines: Sequence[str]) -> Iterator[tuple[list[list[str]], list[str]]]:
    for line in lines:
        words, kinds, kind = [], [], OUTSIDE
        for piece in re.split(r"(</?\w+>)", line):
            if re.fullmatch(r"</?\w+>", piece):
                kind = OUTSIDE if piece[1] == "/" else piece[1:-1]
            else:
                words += piece.split()
                kinds += [kind] * len(piece.split())
        padded, run, names, secrets = ["", *words, ""], [], [], set()
        for at, word in enumerate(words):
            ahead = _named_secret(padded[at], word) if re.search("[:=]", word) else -1
            if ahead >= 0:
                secrets.add(at + ahead)
        for at, word in enumerate([*words, "end"]):
            if at < len(words) and (_marked(word) or at in secrets):
                run.append(word_features(*padded[at : at + 3], at in secrets))
                names.append(kinds[at])
            elif run:
                yield run, names
                run, names = [], []


def train_tagger(lines: Sequence[str] = EXAMPLES, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Tagger:
    """Fit the weights to lines in which tags such as ``<email>...</email>`` mark the passages.

    Maximises the likelihood of the labelled states by gradient steps scaled for each weight.
    """
    runs, names = zip(*_labelled_runs(lines), strict=True)
    states = (OUTSIDE, *sorted({name for row in names for name in row} - {OUTSIDE}))
    features = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
    seen = np.zeros((sum(map(len, runs)), len(features)))
    for row, word in enumerate(word for run in runs for word in run):
        seen[row, [features[f] for f in word]] = 1
    gold = np.eye(len(states))[[states.index(name) for row in names for name in row]]
    weights = Tagger(states, features, np.zeros((len(features), len(states))), np.zeros((len(states), len(states))))
    _, real = weights.scores(runs)
    padded_gold = np.zeros((*real.shape, len(states)))
    padded_gold[real] = gold
    last = real.sum(axis=1) - 1
    rows = np.arange(len(runs))
    squares = [np.full(weights.emit.shape, 1e-8), np.full(weights.move.shape, 1e-8)]
    for _ in range(steps):
        scores = np.zeros((*real.shape, len(states)))
        scores[real] = seen @ weights.emit
        move, steps_long = weights.move, real.shape[1]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + move[0]
        for at in range(1, steps_long):
            ahead[:, at] = _log_sum(ahead[:, at - 1, :, None] + move, 1) + scores[:, at]
        behind[:] = move[:, 0]
        for at in range(steps_long - 2, -1, -1):
            onward = _log_sum(move + (scores[:, at + 1] + behind[:, at + 1])[:, None], 2)
            behind[:, at] = np.where((at < last)[:, None], onward, move[:, 0])
        total = _log_sum(ahead[rows, last] + move[:, 0], 1)
        chance = np.exp(ahead + behind - total[:, None, None])
        emit_step = seen.T @ (gold - chance[real])
        move_step = np.zeros_like(move)
        move_step[0] += (padded_gold[:, 0] - chance[:, 0]).sum(axis=0)
        move_step[:, 0] += (padded_gold[rows, last] - chance[rows, last]).sum(axis=0)
        for at in range(1, steps_long):
            here = real[:, at]
            both = ahead[here, at - 1, :, None] + move + (scores[here, at] + behind[here, at])[:, None]
            move_step += np.einsum("ia,ib->ab", padded_gold[here, at - 1], padded_gold[here, at])
            move_step -= np.exp(both - total[here, None, None]).sum(axis=0)
        for table, step, square in zip((weights.emit, weights.move), (emit_step, move_step), squares, strict=True):
            step = step - decay * len(runs) * table
            square += step**2
            table += rate * step / np.sqrt(square)
    return weights


_WORDS = byte_values(SPACES, lower=False)


def tag_words(offsets: np.ndarray, data: np.ndarray, tagger: Tagger) -> Iterator[tuple[int, int, int, str]]:
    """Yield text, first byte, end and kind of the passages that the tagger finds."""
    words = find_words(offsets, data, _WORDS, hashed=False)
    content = data.tobytes()

    def word(at: int, text: int) -> str:
        inside = words.first[text] <= at < words.first[text + 1]
        return content[words.start[at] : words.end[at]].decode() if inside else ""

    def having(characters: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The words with any of these characters, and their texts."""
        signs = _counts(data, characters)
        found = np.flatnonzero(signs[words.end] > signs[words.start])
        return found, np.searchsorted(words.first, found, "right") - 1

    secrets = set()
    for at, text in zip(*(column.tolist() for column in having(b":=")), strict=True):
        ahead = _named_secret(word(at - 1, text), word(at, text))
        if ahead >= 0 and at + ahead < words.first[text + 1]:
            secrets.add(at + ahead)
    marked = np.union1d(having(b"0123456789@=")[0], np.array(sorted(secrets), np.int64))
    if not len(marked):
        return
    texts = np.searchsorted(words.first, marked, "right") - 1
    features = [
        word_features(word(m - 1, t), word(m, t), word(m + 1, t), m in secrets)
        for m, t in zip(marked.tolist(), texts.tolist(), strict=True)
    ]
    cuts = np.flatnonzero((np.diff(marked) > 1) | (np.diff(texts) > 0)) + 1
    edges = [0, *cuts.tolist(), len(marked)]
    runs = [features[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    # Runs of like length are decoded together, so that one long run does not widen the table of all.
    order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
    states = np.zeros(len(marked), np.int64)
    for begin in range(0, len(order), 512):
        group = order[begin : begin + 512]
        for run, found in zip(group, tagger.decode([runs[i] for i in group]), strict=True):
            states[edges[run] : edges[run + 1]] = found
    breaks = np.ones(len(marked), bool)
    breaks[1:] = (np.diff(marked) > 1) | (np.diff(texts) > 0) | (np.diff(states) != 0)
    begins = np.flatnonzero(breaks)
    for begin, end in zip(begins, np.append(begins[1:], len(marked)) - 1, strict=True):
        if states[begin]:
            start, stop = int(words.start[marked[begin]]), int(words.end[marked[end]])
            passage = content[start:stop]
            start += len(passage) - len(passage.lstrip(b".,;:\"'"))
            stop -= len(passage) - len(passage.rstrip(b".,;:\"'"))
            kind = tagger.states[states[begin]]
            if start < stop and (kind != "card" or _PATTERNS["card"][4](content[start:stop])):
                yield int(texts[begin]), start, stop, kind


def find_spans(texts: pa.Array, tagger: Tagger) -> list[list[dict]]:
    """All passages of each text in order, as character ranges; the tagger's only where no pattern matched."""
    offsets, data = text_buffers(texts)
    spans: list[list[tuple[int, int, str, bool]]] = [[] for _ in range(len(texts))]
    for text, start, end, kind in find_patterns(offsets, data):
        spans[text].append((start, end, kind, True))
    for text, start, end, kind in tag_words(offsets, data, tagger):
        if all(end <= a or b <= start for a, b, _, base in spans[text] if base):
            spans[text].append((start, end, kind, False))
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)]) if any(spans) else None
    order = {kind: number for number, kind in enumerate(KINDS)}
    return [
        [
            {
                "kind": kind,
                "start": int(characters[start] - characters[offsets[text]]),
                "end": int(characters[end] - characters[offsets[text]]),
                "base": base,
            }
            for start, end, kind, base in sorted(found, key=lambda s: (s[0], order.get(s[2], len(order)), s[2]))
        ]
        for text, found in enumerate(spans)
    ]


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Return ``row`` (the input row) and ``found.spans``: kind, start, end and ``base`` of each passage.

    ``base`` is true for what a pattern matched. The tagger's passages may have further kinds, such as
    ``secret``. Places count characters, the end exclusive. NULL and empty texts have none.
    """
    fields = "spans array<struct<kind: string, start: int, end: int, base: boolean>>"
    return scan_texts(docs, text, lambda: lambda texts: {"spans": find_spans(texts, tagger)}, fields)


def mask_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Return ``row`` and ``found.text``: each text with its kind in brackets in place of each passage."""

    def mask(texts: pa.Array) -> dict[str, object]:
        masked = texts.to_pylist()
        for at, spans in enumerate(find_spans(texts, tagger)):
            pieces, done = [], 0
            for span in spans:
                if span["end"] > done:
                    pieces += [masked[at][done : max(done, span["start"])], f"[{span['kind']}]"]
                    done = span["end"]
            if pieces:
                masked[at] = "".join([*pieces, masked[at][done:]])
        return {"text": masked}

    return scan_texts(docs, text, lambda: mask, "text string")
