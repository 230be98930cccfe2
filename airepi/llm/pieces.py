"""A vocabulary of text pieces in a double-array trie, and lattices of all segmentations.

A word is a run of space markers and the bytes up to the next one. No piece used
here has a marker after another character or a line end inside, so a text's
segmentations are those of its words, and every distinct word is worked out
once. The steps run over many words at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

#: Stands for a space; this byte and the next never occur in UTF-8.
SPACE = b"\xfe"
BREAK = b"\xff"
MARKER = "▁"


class Trie(NamedTuple):
    """State s goes to ``base[s] + byte`` if ``check`` there is s; ``piece`` is the piece that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


class Vocabulary(NamedTuple):
    """Pieces as bytes by id, their log scores, the id used for each single byte, and the trie."""

    texts: list[bytes]
    scores: np.ndarray
    of_byte: np.ndarray
    trie: Trie


class Edges(NamedTuple):
    """Pieces that fit into the words: positions before and after, ids; in steps within which no position repeats."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray

    def slices(self) -> list[slice]:
        return [slice(a, b) for a, b in zip(self.steps[:-1].tolist(), self.steps[1:].tolist(), strict=True)]


def build_trie(keys: dict[bytes, int]) -> Trie:
    """The double-array trie of ``keys`` and their values."""
    words = sorted(keys)
    if not words:
        return Trie(np.zeros(512, np.int32), np.full(512, -1, np.int32), np.full(512, -1, np.int32))
    size, window = 1 << 13, 1 << 11
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0] = 0
    first_free = roomy = 1  # only children fill the gaps that families leave
    waiting = [(0, 0, len(words), 0)]
    while waiting:
        state, low, high, depth = waiting.pop()
        if len(words[low]) == depth:
            piece[state] = keys[words[low]]
            low += 1
        if low == high:
            continue
        starts, codes = [], []
        for i in range(low, high):
            if not codes or words[i][depth] != codes[-1]:
                codes.append(words[i][depth])
                starts.append(i)
        if check[first_free] >= 0:
            first_free += int((check[first_free:] < 0).argmax())
        at = max((first_free if len(codes) == 1 else roomy) - codes[0], 0)
        while True:
            while at + window + 256 >= len(check):
                base, check, piece = (
                    np.concatenate([x, np.full(len(x), fill, np.int32)]) for x, fill in ((base, 0), (check, -1), (piece, -1))
                )
            fits = np.logical_and.reduce([check[at + c:at + c + window] < 0 for c in codes])
            if fits.any():
                at += int(fits.argmax())
                break
            at += window
        if len(codes) > 1:
            roomy = max(roomy, at + codes[0])
        base[state] = at
        for code, begin, end in zip(codes, starts, [*starts[1:], high], strict=True):
            check[at + code] = state
            waiting.append((at + code, begin, end, depth + 1))
    return Trie(base, check, piece)


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by
    ``TOKENIZER_DIR``. Files of the merging kind hold ranks instead of log
    probabilities; the piece of rank r then gets a probability in proportion to
    ``1 / (r + 2.7)``, the usual law of word frequencies.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if (scores[usable] == np.round(scores[usable])).all():
        ranks = np.empty(len(usable))
        ranks[np.argsort(-scores[usable], kind="stable")] = np.arange(len(usable))
        scores[usable] = -np.log(ranks + 2.7) - np.log((1 / (ranks + 2.7)).sum())
    texts = [b""] * len(scores)
    of_byte = np.full(256, -1, np.int32)
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            texts[i], of_byte[value] = bytes([value]), i
            scores[i] = scores[usable].min() - 10
    keys = {}
    for i in usable:
        text = model.id_to_piece(i).encode().replace(MARKER.encode(), SPACE)
        texts[i] = text
        if len(text) == 1:
            of_byte[text[0]] = i
        elif SPACE not in text.lstrip(SPACE) and b"\n" not in text:
            keys[text] = i
    return Vocabulary(texts, scores, of_byte, build_trie(keys))


def lattice(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, Edges]:
    """All pieces that fit into ``words``: the words' first and last positions, and the edges between positions.

    Word i has a position before its first byte, ``first[i]``, and one after each
    byte; the last is ``last[i]``. Steps come in the order in which the words are
    read from left to right.
    """
    trie = vocabulary.trie
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(sizes + 1) - 1
    first = last - sizes
    codes = np.frombuffer(BREAK.join(words) + BREAK, dtype=np.uint8).astype(np.int32)
    depth = np.arange(len(codes)) - np.repeat(first, sizes + 1)
    inside = np.ones(len(codes), dtype=bool)
    inside[last] = False
    start = np.flatnonzero(inside)
    found = [(start, vocabulary.of_byte[codes[start]])]
    state = trie.base[0] + codes[start]
    ok = trie.check[state] == 0
    start, state = start[ok], state[ok]
    length = 1
    lengths = [np.full(len(found[0][0]), 1, np.int32)]
    while len(start):
        to = trie.base[state] + codes[start + length]
        ok = (trie.check[to] == state) & (trie.base[state] >= 0)
        start, state = start[ok], to[ok]
        length += 1
        ends = trie.piece[state]
        hit = ends >= 0
        found.append((start[hit], ends[hit]))
        lengths.append(np.full(int(hit.sum()), length, np.int32))
    start, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    length = np.concatenate(lengths)
    key = (depth[start] + length) * (int(length.max(initial=0)) + 1) + length
    order = np.argsort(key, kind="stable")
    start, piece, length, key = start[order], piece[order], length[order], key[order]
    steps = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else np.zeros(1, int)
    return first, last, Edges(start, start + length, piece, steps)


def word_slices(words: list[bytes], limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """``words`` in runs of about ``limit`` bytes."""
    begin = size = 0
    for i, word in enumerate(words, start=1):
        size += len(word)
        if size >= limit or i == len(words):
            yield words[begin:i]
            begin, size = i, 0


def numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The number of each word among the distinct ones, and those."""
    found = pa.array(words, pa.large_binary()).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()
