"""SentencePiece encoding and decoding: the most probable pieces of a text, and the text of pieces.

A text gets a leading space and its spaces become markers. Characters without a
piece are written as their bytes, so decoding restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airepi.llm.pieces import BREAK, SPACE, Vocabulary, lattice, load_vocabulary, numbered, word_slices
from airepi.llm.tables import text_slices


def split_words(text: bytes) -> list[bytes]:
    """A text's words, each with all space markers before it; line ends stand alone."""
    if not text:
        return []
    marked = SPACE + text.replace(b" ", BREAK + SPACE)
    for _ in range(2):  # matches share a marker, so one pass joins every other pair
        marked = marked.replace(SPACE + BREAK + SPACE, SPACE + SPACE)
    marked = marked.replace(b"\n", BREAK + b"\n" + BREAK)
    return [w for w in marked.split(BREAK) if w]


def best_pieces(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi: pieces of the best segmentation of each word, one after another, and their number by word."""
    first, last, edges = lattice(vocabulary, words)
    best = np.full(int(last[-1]) + 1, -np.inf)
    best[first] = 0
    chosen = np.zeros(len(best), np.int32)
    scores = vocabulary.scores[edges.piece]
    for step in edges.slices():
        value, end = best[edges.start[step]] + scores[step], edges.end[step]
        better = value > best[end]
        best[end[better]] = value[better]
        chosen[end[better]] = edges.piece[step][better]
    sizes = np.fromiter(map(len, vocabulary.texts), np.int64, len(vocabulary.texts))
    word, at, back = np.arange(len(words)), last.copy(), []
    counts = np.zeros(len(words), np.int64)
    while len(word):
        piece = chosen[at]
        back.append((word, piece))
        counts[word] += 1
        at = at - sizes[piece]
        more = at > first[word]
        word, at = word[more], at[more]
    ends, out = np.cumsum(counts), np.empty(int(counts.sum()), np.int32)
    for i, (word, piece) in enumerate(back, start=1):
        out[ends[word] - i] = piece
    return out, counts


def gather(values: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The runs ``at`` of ``values``, which holds runs of ``counts`` elements, one after another."""
    starts, sizes = np.cumsum(counts) - counts, counts[at]
    return values[np.repeat(starts[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]


def encode_texts(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after another, and their number by text."""
    split = [split_words(t) for t in texts]
    at, words = numbered([w for text in split for w in text])
    if not words:
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    parts = [best_pieces(vocabulary, some) for some in word_slices(words)]
    pieces, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    upto = np.concatenate([[0], np.cumsum(counts[at])])
    ends = np.cumsum([len(text) for text in split])
    return gather(pieces, counts, at), np.diff(np.concatenate([[0], upto[ends]]))


def decode_pieces(vocabulary: Vocabulary, pieces: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The texts of runs of ``counts`` piece ids."""
    sizes = np.fromiter(map(len, vocabulary.texts), np.int64, len(vocabulary.texts))
    codes = gather(np.frombuffer(b"".join(vocabulary.texts), np.uint8), sizes, pieces)
    ends = np.concatenate([[0], np.cumsum(sizes[pieces])])[np.cumsum(counts)]
    data = codes.tobytes()
    return [data[a:b].replace(SPACE, b" ")[1:] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def encode_documents(docs: DataFrame, model_path: str | None = None, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``carried`` along, ``piece_ids`` and ``restored`` of every document.

    ``restored`` tells whether decoding the ids gives the text again, byte for
    byte. Null and empty texts have no pieces. Repeated rows are encoded one by
    one; an empty table gives an empty result. ``model_path`` is read on the
    driver (see ``load_vocabulary``) and sent along, about 2 MB.
    """
    vocabulary = load_vocabulary(model_path)
    names = ["doc_id", *carried]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            pieces, counts = encode_texts(vocabulary, texts)
            restored = decode_pieces(vocabulary, pieces, counts)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns[:-1],
                    pa.ListArray.from_arrays(offsets, pa.array(pieces)),
                    pa.array([a == b for a, b in zip(texts, restored, strict=True)]),
                ],
                names=[*names, "piece_ids", "restored"],
            )

    fields = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(*names, "text").mapInArrow(run, f"{fields}, piece_ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of the rows of ``encode_documents``; null or no ids give an empty text."""
    vocabulary = load_vocabulary(model_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            counts = np.array([len(x) if x.is_valid else 0 for x in ids], np.int64)
            texts = decode_pieces(vocabulary, ids.flatten().to_numpy(), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.decode() for t in texts], pa.string())], names=["doc_id", "text"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(run, f"doc_id {kind}, text string")
