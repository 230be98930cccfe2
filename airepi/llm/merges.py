"""Byte-pair encoding and decoding with word-ended vocabularies, by tree concatenation.

Text that no word boundary splits may be long. It is cut in halves, which are
encoded apart, and a window around each join is encoded again. The window grows
until its first and last token are those that the two sides had there; what lies
outside can't differ then, since the tokens of a text are settled by each pair
of neighbours alone. Whole texts are joined in the same way: parts of a long
text are encoded by different tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from unicodedata import combining, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from airepi.llm.tables import text_slices

#: Longest word, in bytes, that is merged in one piece.
LEAF_BYTES = 64
#: Texts with more characters are encoded in parts of about this size.
PART_CHARS = 1 << 16
#: Words whose tokens a task keeps at hand.
KNOWN_WORDS = 1 << 18
#: Below this character, every Unicode version since 6 has the same letters and cases.
SETTLED = "\u0530"


def byte_names() -> list[str]:
    """The character by which vocabularies name each byte: printable ones name themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """A byte-pair vocabulary: how text is split into words, and the merges of each word's bytes."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if not self.suffix or spec["decoder"] is not None:
            raise ValueError(f"{path} is not a vocabulary of word-ended tokens")
        ids, names = model["vocab"], byte_names()
        self.inner = [ids[name] for name in names]
        self.final = [ids[name + self.suffix] for name in names]
        self.symbols = {i: (i,) for i in self.inner + self.final}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, made = (ids[a], ids[b]), ids[a + b]
            self.merges[pair] = rank, made
            self.symbols[made] = self.symbols[pair[0]] + self.symbols[pair[1]]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        texts = {i: text for text, i in (ids | self.special).items()}
        self.texts = [texts.get(i, "") for i in range(max(texts) + 1)]
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.rules = json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []})

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Tokens of neighbouring symbols: the merge of lowest rank first, from left to right."""
        found, none = self.merges.get, (len(self.merges), -1)
        tokens = list(symbols)
        while len(tokens) > 1:
            ranks = [found(pair, none) for pair in zip(tokens, tokens[1:])]
            best = min(ranks)
            if best is none:
                break
            merged, i = [], 0
            while i < len(tokens):
                if i < len(ranks) and ranks[i] == best:
                    merged.append(best[1])
                    i += 2
                else:
                    merged.append(tokens[i])
                    i += 1
            tokens = merged
        return tokens

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring stretches of text, from the tokens of each."""
        width = 1
        while True:
            before, after = left[-width:], right[:width]
            window = self.merge([s for token in before + after for s in self.symbols.get(token, (token,))])
            if (width >= len(left) or window[0] == before[0]) and (width >= len(right) or window[-1] == after[-1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def join_all(self, parts: Sequence[list[int]]) -> list[int]:
        """Tokens of a row of neighbouring stretches, joined as a balanced tree."""
        if len(parts) < 2:
            return parts[0] if parts else []
        half = len(parts) // 2
        return self.join(self.join_all(parts[:half]), self.join_all(parts[half:]))

    def word(self, word: str, ended: bool = True) -> list[int]:
        """Tokens of one word; without ``ended``, more of it follows elsewhere."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        if ended:
            symbols[-1] = self.final[data[-1]]
        leaves = [symbols[i:i + LEAF_BYTES] for i in range(0, len(symbols), LEAF_BYTES)]
        return self.join_all([self.merge(leaf) for leaf in leaves])


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary at ``path``, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def word_splitter(vocabulary: Vocabulary) -> Callable[[str], list[str]]:
    """A function that gives the words of a text in the form that the vocabulary has them in.

    Texts with characters whose class or case depends on the version of Unicode
    go through the tokenizers library, which the vocabulary was made for.
    """
    find = regex.compile(vocabulary.pattern).findall
    rules = Tokenizer.from_str(vocabulary.rules)
    split = pre_tokenizers.Split(Regex(vocabulary.pattern), behavior="removed", invert=True)

    def words(text: str) -> list[str]:
        if text.isascii():
            return find(text.lower())
        if max(text) < SETTLED:  # a capital sigma has one small form here, also at a word's end
            return find(normalize("NFC", text).replace("Σ", "σ").lower())
        return [word for word, _ in split.pre_tokenize_str(rules.normalizer.normalize_str(text))]

    return words


def text_encoder(vocabulary: Vocabulary) -> Callable[[str, bool], list[int]]:
    """A function that gives the tokens of a text; the second argument tells whether its last word ends there."""
    words = word_splitter(vocabulary)
    known = lru_cache(KNOWN_WORDS)(lambda word: tuple(vocabulary.word(word)))
    marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def plain(text: str, ended: bool) -> list[int]:
        found = words(text)
        last = [] if ended or not found else vocabulary.word(found.pop(), ended=False)
        short = max(map(len, found), default=0) <= LEAF_BYTES  # long ones are not worth keeping
        return [*chain.from_iterable(map(known if short else vocabulary.word, found)), *last]

    def encode(text: str, ended: bool = True) -> list[int]:
        if not vocabulary.special or not marks.search(text):
            return plain(text, ended)
        pieces = marks.split(text)
        tokens = []
        for i, piece in enumerate(pieces):
            last = i == len(pieces) - 1
            tokens += [vocabulary.special[piece]] if i % 2 else plain(piece, ended or not last)
        return tokens

    return encode


def text_parts(
    text: str, size: int, words: Callable[[str], list[str]], special: Iterable[str]
) -> Iterator[tuple[str, bool]]:
    """Neighbouring parts of a text, each with whether its last word ends there.

    A part ends at the first place after ``size`` characters where both sides can
    be split into ``words`` apart: no accent, apostrophe or special token lies across.
    """
    reach = max(map(len, special), default=0)
    start, at = 0, size
    while at < len(text):
        a, b, around = text[at - 1], text[at], text[max(at - reach, 0):at + reach]
        apart = combining(b) == 0 and normalize("NFC", a + b) == a + b and "'" not in text[max(at - 2, 0):at]
        if apart and not any(token in around for token in special):
            yield text[start:at], [len(words(x)) for x in (a, b, a + b)] != [1, 1, 1]
            start, at = at, at + size
        else:
            at += 1
    yield text[start:], True


def _lists(tokens: list[list[int]]) -> pa.ListArray:
    """Lists of token ids as one Arrow column."""
    ends = np.cumsum([0, *map(len, tokens)])
    flat = np.fromiter(chain.from_iterable(tokens), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, as the tokenizers library gives them.

    Special tokens written in a text count as such; none are added. Null and empty
    texts have no tokens. Repeated rows and ids are encoded one by one; an empty
    table gives an empty result; columns other than ``doc_id`` and ``text`` are not
    read. The vocabulary is read on the driver and sent along, about 10 MB.

    Texts of more than ``part_chars`` characters are cut into parts that any task
    may encode; one task then joins the tokens of a text, which are one row anyway.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = text_encoder(vocabulary)
        for rows, texts in text_slices(batches):
            ended = rows.column("ended").to_pylist()
            tokens = [tokens_of(text.decode(), end) for text, end in zip(texts, ended, strict=True)]
            kept = [rows.column(name) for name in ("doc_id", "row", "part")]
            yield pa.RecordBatch.from_arrays([*kept, _lists(tokens)], names=["doc_id", "row", "part", "token_ids"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_splitter(vocabulary)
        for rows, texts in text_slices(batches):
            parts = [
                (i, part, *piece)
                for i, text in enumerate(texts)
                for part, piece in enumerate(text_parts(text.decode(), part_chars, words, vocabulary.special))
            ]
            at, number, pieces, ended = (list(x) for x in zip(*parts, strict=True))
            kept = [rows.column(name).take(pa.array(at)) for name in ("doc_id", "row")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(number, pa.int32()), pa.array(ended), pa.array(pieces, pa.string())],
                names=["doc_id", "row", "part", "ended", "text"],
            )

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                parts = sorted(batch.column("parts")[i].as_py(), key=lambda part: part["part"])
                tokens = vocabulary.join_all([part["token_ids"] for part in parts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1), _lists([tokens])], names=["doc_id", "token_ids"]
                )

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > part_chars
    fields = f"doc_id {kind}, row long, part int"
    short_rows = numbered.where(~long).select(
        "doc_id", "row", F.lit(0).alias("part"), F.lit(True).alias("ended"), "text"
    )
    parts = numbered.where(long).mapInArrow(cut, f"{fields}, ended boolean, text string").repartition("row", "part")
    joined = (
        parts.mapInArrow(encode, f"{fields}, token_ids array<int>")
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.struct("part", "token_ids")).alias("parts"))
        .mapInArrow(join, f"doc_id {kind}, token_ids array<int>")
    )
    whole = short_rows.mapInArrow(encode, f"{fields}, token_ids array<int>").select("doc_id", "token_ids")
    return whole.unionByName(joined)


def decode_documents(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The rows of ``encode_documents`` with their ``text``: the tokens, one space between them.

    Special tokens are kept, as the tokenizers library does when told not to skip
    them. Null or no ids give an empty text.
    """
    texts = pa.array(load_vocabulary(vocabulary_path).texts)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            tokens = pa.ListArray.from_arrays(ids.offsets, texts.take(ids.values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pc.binary_join(tokens, " ")], names=["doc_id", "token_ids", "text"]
            )

    ids = F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids")
    return encoded.select("doc_id", ids).mapInArrow(run, f"doc_id {kind}, token_ids array<int>, text string")
