"""Byte-level BPE encoding by speculation: guess each word's tokens, then check the guess.

Merging byte pairs one by one is slow. A greedy longest match guesses the tokens of a word at
once, and the guess is right exactly if every two neighbours would stay apart when merged on
their own. Few different pairs occur, so each is merged once and looked up from then on, for all
words of a batch in one step. Only words with a pair that fails are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventide.llm.scan import scan_texts

# The pattern that splits text before merging, and Unicode's white space, of which it keeps a run
# together but for a last space before a word.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces(tokens: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The bytes of 32-bit tokens that stand in a row, cut into parts of so many tokens each."""
    data = tokens.astype(np.int32).tobytes()
    ends = np.cumsum(counts) * 4
    return [data[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist(), strict=True)]


class BytePairs:
    """A vocabulary with its merges, and the words and pairs met so far.

    Tokens of words are kept as the bytes of their 32-bit ids. ``most_words`` bounds the words
    remembered; beyond it they are forgotten and encoded anew.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 400_000):
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        self.ids = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.special:
            self.ids.pop(content.encode(), None)
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        self.size = 2 + max([*self.ids.values(), *self.special.values()])  # the last number stands for no token
        self.merged = np.array([token for _, token in sorted(self.merges.values())])
        codes = np.array([a * self.size + b for a, b in self.merges])
        self.code_ranks = np.array([rank for rank, _ in self.merges.values()])[np.argsort(codes)]
        self.codes = np.sort(codes)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.most_words = most_words
        self.pairs = np.zeros(0, np.int64)  # sorted, with whether the two tokens stay apart
        self.apart = np.zeros(0, bool)
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("unit", "split", "specials", "prefixes", "spelling", "letters")}

    @cached_property
    def unit(self) -> re.Pattern:
        """Runs without white space, with the space before; much faster to find than words."""
        return re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

    @cached_property
    def split(self) -> regex.Pattern:
        return regex.compile(SPLIT)

    @cached_property
    def specials(self) -> re.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else re.compile("(?!)")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or the number of merges if there is none."""
        codes = left * self.size + right
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[place] == codes, self.code_ranks[place], len(self.merged))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """For each word merge the pair of the lowest rank, the leftmost first, until none is left.

        Words of like length go through the steps together, one merge of each at a time.
        """
        result = [b""] * len(words)
        lengths = np.array([len(word) for word in words])
        order = np.argsort(lengths, kind="stable")
        for group in np.array_split(order, range(20_000, len(order), 20_000)):
            long = group[lengths[group] > 64]
            for at in long:
                result[at] = np.array(self._merge_long(words[at]), np.int32).tobytes()
            group = group[: len(group) - len(long)]
            if len(group):
                for at, tokens in zip(group, self._merge_together([words[i] for i in group]), strict=True):
                    result[at] = tokens
        return result

    def _merge_together(self, words: list[bytes]) -> list[bytes]:
        width = max(2, max(map(len, words)))
        left = np.array([len(word) for word in words])
        # One column more than the words need, so that there is always something to move in.
        table = np.frombuffer(b"".join(word.ljust(width + 1, b"\0") for word in words), np.uint8)
        columns = np.arange(width + 1)
        tokens = np.where(columns < left[:, None], self.byte_ids[table].reshape(len(words), -1), self.size - 1)
        ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
        none, rows = len(self.merged), np.arange(len(words))
        while True:
            best = ranks[rows].argmin(axis=1)
            open_rows = ranks[rows, best] < none
            rows, best = rows[open_rows], best[open_rows]
            if not len(rows):
                return pieces(tokens[columns < left[:, None]], left)
            merged = self.merged[ranks[rows, best]]
            after = np.minimum(columns + (columns > best[:, None]), width)
            moved = np.take_along_axis(tokens[rows], after, axis=1)
            moved[np.arange(len(rows)), best] = merged
            moved[:, -1] = self.size - 1
            tokens[rows] = moved
            left[rows] -= 1
            shifted = np.take_along_axis(ranks[rows], np.minimum(after[:, :-1], width - 1), axis=1)
            shifted[:, -1] = none
            at = np.arange(len(rows))
            shifted[at, best] = self._rank(merged, moved[at, best + 1])
            before = np.flatnonzero(best > 0)
            shifted[before, best[before] - 1] = self._rank(moved[before, best[before] - 1], merged[before])
            ranks[rows] = shifted

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, with a heap of pairs, so that time grows little faster than the word."""
        tokens: list[int | None] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(word) and (found := self.merges.get((tokens[left], tokens[right]))):
                heapq.heappush(heap, (found[0], left, right, tokens[left], tokens[right], found[1]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, a, b, merged = heapq.heappop(heap)
            if tokens[left] != a or tokens[right] != b or after[left] != right:
                continue
            tokens[left], tokens[right] = merged, None
            after[left] = after[right]
            if after[left] < len(word):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [t for t in tokens if t is not None]

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """A tree of the tokens' bytes: for each node and next byte the next node (0: none), and each node's token (-1: none).

        Nodes that lead no further have the highest numbers and no row in the first table.
        """
        tokens = [token for token in self.ids if b"\xff" not in token]
        inner = {b""} | {token[:size] for token in tokens for size in range(1, len(token))}
        nodes = {prefix: i for i, prefix in enumerate([*sorted(inner), *(t for t in tokens if t not in inner)])}
        after = np.zeros((len(inner), 256), np.int32)
        for prefix, node in nodes.items():
            if prefix:
                after[nodes[prefix[:-1]], prefix[-1]] = node
        return after, np.array([self.ids.get(prefix, -1) for prefix in nodes], np.int32)

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedy longest match from the left: all words' tokens in a row, how many each has, and which have one after them.

        The longest token is found at every byte at once; then each word goes from one token to the next.
        """
        after, token_of = self.prefixes
        # A byte that no UTF-8 text has ends every word.
        data = np.frombuffer(b"\xff".join([*words, b""]), np.uint8)
        best, size = self.byte_ids[data].astype(np.int32), np.ones(len(data), np.int32)
        at, depth = np.flatnonzero(data != 0xFF).astype(np.int32), 1
        node = after[0, data[at]]
        while len(at):
            on = (node > 0) & (node < len(after))
            at, node = at[on], after[node[on], data[at[on] + depth]]
            depth += 1
            whole = token_of[node] >= 0
            best[at[whole]], size[at[whole]] = token_of[node[whole]], depth
        ends = np.flatnonzero(data == 0xFF)
        here = np.concatenate([[0], ends[:-1] + 1])
        begins = np.zeros(len(data) + 1, bool)
        while len(here):
            begins[here] = True
            here = here + size[here]
            here = here[data[here] != 0xFF]
        places = np.flatnonzero(begins)
        counts = np.diff(np.searchsorted(places, ends), prepend=0)
        return best[places], counts, places[:-1] + size[places[:-1]] == places[1:]

    def stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the two tokens of each pair (first * 2**32 + second) are what merging their bytes gives."""
        new = np.setdiff1d(pairs, self.pairs)
        if len(new):
            spelling = self.spelling
            first, second = new >> 32, new & 0xFFFFFFFF
            merged = self.merge([spelling[a] + spelling[b] for a, b in zip(first.tolist(), second.tolist(), strict=True)])
            halves = pieces(np.stack([first, second], axis=1).ravel(), np.full(len(new), 2))
            apart = np.array([tokens == pair for tokens, pair in zip(merged, halves, strict=True)])
            order = np.argsort(np.concatenate([self.pairs, new]), kind="stable")
            self.pairs = np.concatenate([self.pairs, new])[order]
            self.apart = np.concatenate([self.apart, apart])[order]
        return self.apart[np.searchsorted(self.pairs, pairs)]

    @cached_property
    def spelling(self) -> list[bytes]:
        """The bytes of each token by its id."""
        table = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            table[i] = token
        return table

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Guess all words, check all neighbours at once, and merge only the words that fail."""
        if not words:
            return []
        tokens, counts, followed = self.guess(words)
        inside = np.flatnonzero(followed)
        failed = inside[~self.stay_apart((tokens[inside].astype(np.int64) << 32) + tokens[inside + 1])]
        wrong = np.unique(np.searchsorted(np.cumsum(counts), failed, "right")).tolist()
        encoded = pieces(tokens, counts)
        for word, merged in zip(wrong, self.merge([words[i] for i in wrong]), strict=True):
            encoded[word] = merged
        return encoded

    def learn(self, units: set[str]) -> None:
        """Encode and remember units not met before, and their words."""
        if len(self.known) + len(units) > self.most_words:
            self.known = {}
        known = self.known
        new = [unit for unit in units if unit not in known]
        parts = [self.split.findall(unit) for unit in new]
        distinct = list({word for words in parts for word in words if word not in known})
        known.update(zip(distinct, self.encode_words([word.encode() for word in distinct]), strict=True))
        known.update((u, b"".join([known[w] for w in words])) for u, words in zip(new, parts, strict=True) if len(words) > 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; none for NULL."""
        pieces = [self.specials.split(text or "") for text in texts.to_pylist()]
        found = [[self.unit.findall(p) if i % 2 == 0 else p for i, p in enumerate(text)] for text in pieces]
        self.learn(set().union(*(units for text in found for units in text[::2])))
        ids = [
            b"".join(
                np.int32(self.special[part]).tobytes() if isinstance(part, str) else b"".join(map(self.known.get, part))
                for part in text
            )
            for text in found
        ]
        offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become the replacement character."""
        offsets = ids.offsets.to_numpy().astype(np.int64)
        tokens = ids.values.to_numpy()[offsets[0] : offsets[-1]]
        letters, starts, sizes = self.letters
        size = sizes[tokens]
        ends = np.cumsum(size)
        # Each token's bytes stand together in one long string of all tokens.
        data = letters[np.arange(int(size.sum())) + np.repeat(starts[tokens] - (ends - size), size)].tobytes()
        edges = np.concatenate([[0], ends])[offsets - offsets[0]].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())

    @cached_property
    def letters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token starts and how long it is."""
        sizes = np.array([len(token) for token in self.spelling])
        return np.frombuffer(b"".join(self.spelling), np.uint8), np.cumsum(sizes) - sizes, sizes


def _shared(docs: DataFrame, tokenizer_json: str):
    return docs.sparkSession.sparkContext.broadcast(BytePairs(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Return ``row`` (the input row) and ``found.ids``, the token ids of its text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Special tokens are
    recognised in the text and none are added. NULL and empty texts have no ids.
    """
    pairs = _shared(docs, tokenizer_json)
    return scan_texts(docs, text, lambda: lambda texts: {"ids": pairs.value.encode(texts)}, "ids array<int>")


def decode_ids(rows: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """Return ``row`` (the input row) and ``found.text``, the text that its token ids spell, special tokens included."""
    pairs = _shared(rows, tokenizer_json)
    return scan_texts(rows, ids, lambda: lambda lists: {"text": pairs.value.decode(lists)}, "text string")


def encode_and_decode(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Return ``row``, ``found.ids`` and ``found.text``, the text that the ids spell: both steps above in one pass.

    A task then needs one Python process with one copy of the vocabulary. NULL gives no ids and an empty text.
    """
    pairs = _shared(docs, tokenizer_json)

    def both(texts: pa.Array) -> dict[str, object]:
        ids = pairs.value.encode(texts)
        return {"ids": ids, "text": pairs.value.decode(ids)}

    return scan_texts(docs, text, lambda: both, "ids array<int>, text string")
