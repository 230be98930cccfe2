"""Ranked search for many items at once, as products of dense matrices.

Documents are reduced to the terms that the items have. A block of documents
becomes a matrix of term impacts, and its product with the matrix of the items'
term weights scores every document for every item. All values are whole numbers.
Doubles hold those exactly below 2**53, so the vocabulary is multiplied in tiles
whose sums stay below, and the sums of the tiles are added as integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from airepi.llm.tables import stored, text_slices

# ASCII letters and digits and all bytes of other characters are parts of terms; only A-Z change case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Terms, with repeats, of the items that are searched for in one pass.
ITEM_TERMS = 1 << 20
#: Size of the documents' matrices.
TILE_TERMS, TILE_DOCUMENTS = 4096, 512

EXACT = 1 << 53
#: No impact of a term is greater.
TOP_IMPACT = 1_000_000

K1_EIGHTH, B_PERCENT = 8, 75


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text with repeats."""
    return text.translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, limit: int) -> Iterator[list[Row]]:
    """Different items with their ``terms``, in blocks of about ``limit`` terms, one block at a time."""
    block, size = [], 0
    for item in items.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(terms_of((item.text or "").encode()))
        if terms:
            block.append(Row(item_id=item.item_id, terms=terms))
            size += terms.total()
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of ``terms`` and, for those in ``columns``, which occur and how often."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sizes, found, times = [], [], []
            for text in texts:
                terms = terms_of(text)
                sizes.append(len(terms))
                known = Counter(map(columns.get, terms))
                known.pop(None, None)
                found.append(list(known))
                times.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                names=["doc_id", "terms", "found", "times"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, terms long, found array<int>, times array<long>")


def vocabulary_tiles(weights: np.ndarray) -> list[slice]:
    """Tiles of the columns of ``weights`` within which no item's score can reach 2**53."""
    tiles, start, sums = [], 0, np.zeros(len(weights), np.int64)
    for column in range(weights.shape[1]):
        sums = sums + weights[:, column] * TOP_IMPACT
        if column > start and (column - start == TILE_TERMS or sums.max() >= EXACT):
            tiles.append(slice(start, column))
            start, sums = column, weights[:, column] * TOP_IMPACT
    return [*tiles, slice(start, weights.shape[1])]


def product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The exact product of whole numbers, by doubles where they hold it."""
    if int(weights.sum(axis=1).max()) * TOP_IMPACT < EXACT:
        return (weights.astype(np.float64) @ impacts).astype(np.int64)
    return weights @ impacts.astype(np.int64)  # one term, repeated very often in an item


def best(found: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of each item by descending score, then ascending ``doc_id``."""
    order = [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    found = found.take(pc.sort_indices(found, sort_keys=order))
    item = found.column("item").to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def search_block(docs: DataFrame, block: list[Row], k: int, item_kind: str) -> DataFrame:
    """``search`` for the items of one block."""
    columns = {term: i for i, term in enumerate(dict.fromkeys(term for item in block for term in item.terms))}
    counts = stored(term_counts(docs, columns), "term-counts")
    n_docs, n_terms = counts.where("terms > 0").agg(F.count("*"), F.coalesce(F.sum("terms"), F.lit(0))).first()
    held = dict(counts.select(F.explode("found").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((len(block), len(columns)), np.int64)
    for i, item in enumerate(block):
        for term, times in item.terms.items():
            column = columns[term]
            weights[i, column] = times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(column, 0) + 1)))
    tiles = vocabulary_tiles(weights)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, least = None, np.ones(len(block), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                rows = batch.slice(start, TILE_DOCUMENTS)
                found, times = (rows.column(name).flatten().to_numpy() for name in ("found", "times"))
                doc = np.repeat(np.arange(rows.num_rows), rows.column("found").value_lengths().to_numpy())
                length = 100 - B_PERCENT + B_PERCENT * rows.column("terms").to_numpy() * n_docs // max(n_terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + K1_EIGHTH * length[doc])
                scores = np.zeros((len(block), rows.num_rows), np.int64)
                for tile in tiles:
                    inside = (found >= tile.start) & (found < tile.stop)
                    impacts = np.zeros((tile.stop - tile.start, rows.num_rows))
                    impacts[found[inside] - tile.start, doc[inside]] = impact[inside]
                    scores += product(weights[:, tile], impacts)
                item, at = np.nonzero(scores >= least[:, None])  # with all that tie with the last one kept
                new = pa.table({"item": item, "doc_id": rows.column("doc_id").take(pa.array(at)), "score": scores[item, at]})
                kept = best(new if kept is None else pa.concat_tables([kept, new]), k)
                of_item = kept.column("item").to_numpy()
                last = np.flatnonzero(np.bincount(of_item, minlength=len(block)) == k)
                least[last] = kept.column("score").to_numpy()[np.searchsorted(of_item, last, side="right") - 1]
        if kept is not None:
            yield from kept.to_batches()

    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = (
        counts.where("size(found) > 0")
        .mapInArrow(run, f"item long, doc_id {kind}, score long")
        .select("item", F.row_number().over(by_score).alias("rank"), "doc_id", "score")
        .where(F.col("rank") <= k)
    )
    names = docs.sparkSession.createDataFrame(
        [(i, item.item_id) for i, item in enumerate(block)], f"item long, item_id {item_kind}"
    )
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, item_terms: int = ITEM_TERMS) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, with A-Z in lower case. A term counts
    more the fewer documents hold it, and the more often it stands in a document,
    compared with the document's length. Scores are whole numbers; equal ones are
    ranked by ascending ``doc_id``, missing ids last. Documents without a term of
    the item have no rank, so items may have fewer rows, or none.

    Null texts have no terms. Repeated documents are ranked one by one. Items that
    are equal in id and text count once; items with one id and different texts
    are ranked apart. Other columns are not read. Items are taken in blocks of
    about ``item_terms`` terms; each block reads all documents.
    """
    item_kind = items.schema["item_id"].dataType.simpleString()
    blocks = [search_block(docs, block, k, item_kind) for block in item_blocks(items, item_terms)]
    if not blocks:
        none = docs.join(items.select("item_id"), F.lit(False))
        return none.select("item_id", F.lit(0).alias("rank"), docs["doc_id"], F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, blocks)
