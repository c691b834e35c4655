"""Byte-pair encoding and decoding, fast where a quick guess proves right.

The longest known token at each place of a word is a good guess of its encoding.
A guess is right exactly if merging would keep every two neighbours apart, which
the merge list tells for all pairs at once. Only words with a pair that would
not stay apart are merged step by step."""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.tables import read_table
from reelmart.llm.tokens import PieceEncoder

NEVER = np.int64(1) << 40  # later than any merge
LAST_KEY = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    where it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Ids(NamedTuple):
    """The encoding of one text."""

    ids: list[int]


class MergeRules:
    """Vocabulary and merges of a BPE model as arrays over symbols and tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.word_end = word_end
        self.symbols: dict[str, int] = {}
        self.size = max(vocabulary.values()) + 1
        self.rank = np.full(self.size, -1, np.int64)  # when a token is made; -1 for single letters
        self.left, self.right = np.full(self.size, -1, np.int64), np.full(self.size, -1, np.int64)
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a.removesuffix(word_end) + b if word_end else a + b])
                          for a, b in merges], np.int64).reshape(-1, 3)
        self.merges = {(a, b): (rank, made) for rank, (a, b, made) in enumerate(pairs.tolist())}
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = np.append(keys[order], LAST_KEY), np.append(order, NEVER)
        for rank in range(len(pairs) - 1, -1, -1):  # of several ways to make a token the first one counts
            a, b, made = pairs[rank]
            self.rank[made], self.left[made], self.right[made] = rank, a, b
        made = np.flatnonzero(self.rank >= 0)
        reachable = np.ones(self.size, bool)
        reachable[made] = self.stay_apart(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])].tolist():
            reachable[token] &= reachable[self.left[token]] and reachable[self.right[token]]
        self._grow_trie({t: i for t, i in vocabulary.items() if reachable[i]})

    def letters(self, token: str) -> list[str]:
        """The symbols of a word or token: letters, the last one with the mark
        of a word's end if it has one."""
        ended = bool(self.word_end) and token.endswith(self.word_end) and token != self.word_end
        body = token.removesuffix(self.word_end) if ended else token
        return [*body[:-1], body[-1:] + self.word_end] if ended else [*body]

    def _grow_trie(self, vocabulary: dict[str, int]) -> None:
        steps: dict[tuple[int, int], int] = {}
        tokens = [-1]
        for token, number in vocabulary.items():
            node = 0
            for letter in self.letters(token):
                step = (node, self.symbols.setdefault(letter, len(self.symbols)))
                if step not in steps:
                    steps[step] = len(tokens)
                    tokens.append(-1)
                node = steps[step]
            tokens[node] = number
        self.node_tokens = np.array(tokens)
        keys = np.array([node * len(self.symbols) + symbol for node, symbol in steps], np.int64)
        order = np.argsort(keys)
        self.steps, self.targets = np.append(keys[order], LAST_KEY), np.append(np.array(list(steps.values()))[order], -1)

    def merge_ranks(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The rank of each merge of ``x`` and ``y``, ``NEVER`` without one."""
        keys = x * self.size + y
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def stay_apart(self, x: np.ndarray, y: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the letters of ``x`` and ``y`` side by side gives just
        these two tokens (before the merge ``until``).

        Time runs backwards: of the two tokens at the border, the one made last
        is taken apart again. Had the pair then at the border an earlier merge
        than the one taken back, it would have been merged across the border.
        Of equal merges the left one comes first."""
        apart = np.ones(len(x), bool)
        until = np.full(len(x), NEVER) if until is None else until
        rows = np.arange(len(x))
        while len(rows):
            crossed = self.merge_ranks(x, y) < until
            apart[rows[crossed]] = False
            made_x, made_y = self.rank[x], self.rank[y]
            on = ~crossed & (np.maximum(made_x, made_y) >= 0)
            rows, x, y, made_x, made_y = rows[on], x[on], y[on], made_x[on], made_y[on]
            undo_x = made_x > made_y
            until = np.where(undo_x, made_x, made_y + 1)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return apart

    def longest_tokens(self, symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at each symbol and its length, where
        ``left`` symbols of the word remain."""
        token, length = np.full(len(symbols), -1, np.int64), np.ones(len(symbols), np.int64)
        places, nodes, depth = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0
        while len(places):
            keys = nodes * len(self.symbols) + symbols[places + depth]
            at = np.searchsorted(self.steps, keys)
            hit = self.steps[at] == keys
            places, nodes = places[hit], self.targets[at[hit]]
            depth += 1
            ends = self.node_tokens[nodes] >= 0
            token[places[ends]], length[places[ends]] = self.node_tokens[nodes[ends]], depth
            on = left[places] > depth
            places, nodes = places[on], nodes[on]
        return token, length

    def merge(self, tokens: list[int]) -> list[int]:
        """Merge single letters in the order of the merge list, equal merges from
        left to right."""
        after, before = [*range(1, len(tokens) + 1)], [*range(-1, len(tokens) - 1)]
        queue = [(self.merges[pair][0], at, pair) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapq.heapify(queue)
        tokens = [*tokens, -1]
        while queue:
            _, at, pair = heapq.heappop(queue)
            if (tokens[at], tokens[after[at]]) != pair:
                continue  # one of the two was merged with another neighbour
            gone = after[at]
            tokens[at], tokens[gone] = self.merges[pair][1], -1
            after[at] = after[gone]
            if after[at] < len(before):
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0 and after[place] < len(before):
                    pair = (tokens[place], tokens[after[place]])
                    if pair in self.merges:
                        heapq.heappush(queue, (self.merges[pair][0], place, pair))
        return [token for token in tokens if token >= 0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one after another, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        number = {letter: self.symbols.get(letter, -1) for letter in set(chain.from_iterable(words))}
        symbols = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
        ends = np.cumsum(lengths)
        if self.word_end:
            symbols[ends - 1] = [self.symbols.get(word[-1] + self.word_end, -1) for word in words]
        if symbols.min(initial=0) < 0:
            raise ValueError("a letter is not in the vocabulary")
        word = np.repeat(np.arange(len(words)), lengths)
        token, length = self.longest_tokens(symbols, ends[word] - np.arange(len(symbols)))
        # Follow the guess through all words side by side.
        chosen, at, rows = np.zeros(len(symbols), bool), ends - lengths, np.arange(len(words))
        while len(at):
            chosen[at] = True
            at = at + length[at]
            on = at < ends[rows]
            at, rows = at[on], rows[on]
        places = np.flatnonzero(chosen)
        tokens, word = token[places], word[places]
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.zeros(len(words), bool)
        wrong[word[inner[~self.stay_apart(tokens[inner], tokens[inner + 1])]]] = True
        wrong[word[tokens < 0]] = True
        counts = np.bincount(word, minlength=len(words))
        if wrong.any():
            single = np.append(self.node_tokens[self.targets[np.searchsorted(self.steps, np.arange(len(self.symbols)))]], -1)
            parts = np.split(tokens, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(wrong).tolist():
                parts[i] = np.array(self.merge(single[symbols[ends[i] - lengths[i]:ends[i]]].tolist()), np.int64)
                counts[i] = len(parts[i])
            tokens = np.concatenate(parts)
        return tokens, counts


class SpeculativeBpe:
    """Encodes texts as the tokenizer file at ``path`` says. Its own rules
    normalise texts and cut them into words; strings of special tokens are
    these tokens wherever they stand in a text."""

    def __init__(self, path: str, library):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rules = MergeRules(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.normalizer, self.cutter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[Ids]:
        """The ids of each text."""
        words: list[str] = []
        plan: list[list[int | range]] = []  # per text: special ids and ranges of words
        for text in texts:
            steps: list[int | range] = []
            for part in self.special_text.split(text) if self.special and "<" in text else (text,):
                if part in self.special:
                    steps.append(self.special[part])
                elif part:
                    part = self.normalizer.normalize_str(part) if self.normalizer else part
                    first = len(words)
                    words += [word for word, _ in self.cutter.pre_tokenize_str(part)]
                    steps.append(range(first, len(words)))
            plan.append(steps)
        if not words:
            return [Ids([s for s in steps if isinstance(s, int)]) for steps in plan]
        tokens, counts = self.rules.encode(words)
        ends, tokens = np.concatenate([[0], np.cumsum(counts)]).tolist(), tokens.tolist()
        return [Ids([i for s in steps for i in ([s] if isinstance(s, int) else tokens[ends[s.start]:ends[s.stop]])])
                for steps in plan]


class SpeculativeEncoder(PieceEncoder):
    """Encodes text columns, each distinct piece of text once."""

    def __init__(self, path: str):
        super().__init__(path)
        self.library, self.tokenizer = self.tokenizer, SpeculativeBpe(path, self.tokenizer)


@lru_cache(maxsize=1)
def _encoder(path: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(path)


@lru_cache(maxsize=1)
def _token_texts(path: str) -> tuple[list[bytes], bytes]:
    """The text of each token and what stands between two of them: a space, or
    nothing in vocabularies whose letters are decoded to bytes."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    tokens = {**stored["model"]["vocab"], **{t["content"]: t["id"] for t in stored["added_tokens"]}}
    texts = [b""] * (max(tokens.values()) + 1)
    decoder = stored["decoder"] and stored["decoder"]["type"]
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"no rule for decoder {decoder}")
    byte = {letter: b for b, letter in enumerate(byte_letters())} if decoder else {}
    for token, number in tokens.items():
        known = decoder and all(letter in byte for letter in token)
        texts[number] = bytes(byte[letter] for letter in token) if known else token.encode()
    return texts, b"" if decoder else b" "


def encode_texts(text: Column | str, tokenizer: str) -> Column:
    """The token ids of each text, without special tokens around it. A null text
    is empty and has none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = _encoder(tokenizer).encode(texts)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))

    return encode(text)


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The text that the ids stand for, special tokens included. Bytes that are
    no valid character become U+FFFD. Null ids are none; an id that the
    vocabulary lacks is left out."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts, between = _token_texts(tokenizer)
        known = np.array([bool(t) for t in texts])
        out = []
        for row in rows:
            own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int64)
            own = own[(own >= 0) & (own < len(known))]
            out.append(between.join([texts[i] for i in own[known[own]].tolist()]).decode(errors="replace"))
        return pa.array(out, pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``token_ids``, the encoding of ``text``, and ``decoded``, the text that
    these ids give. Columns of these names are replaced."""
    return docs.withColumn("token_ids", encode_texts("text", tokenizer)).withColumn("decoded", decode_ids("token_ids", tokenizer))


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole ``documents`` table, decode the ids and report digests of
    both."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    ids = F.col("token_ids")
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
