import math
import re
from collections import Counter

import numpy as np
import pytest
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def by_formula(texts, items, k=10):
    """Every item's ranking, each document scored on its own."""
    docs = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in enumerate(texts)}
    n_docs, n_terms = sum(bool(d) for d in docs.values()), sum(d.total() for d in docs.values())
    held = Counter(term for d in docs.values() for term in d)
    for item_id, text in items:
        scores = []
        for i, doc in docs.items():
            m = 25 + 75 * doc.total() * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * doc[t] // (1000 * doc[t] + 8 * m))
                for t in TERM.findall((text or "").translate(LOWER)) if doc[t]
            ), i))
        yield from ((item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], start=1) if s)


@pytest.mark.parametrize("item_terms", [1 << 20, 50])
def test_rankings_equal_the_formula_applied_to_each_document(spark, item_terms):
    copies = [prose(1, 40)] * 15  # more ties than ranks
    texts = [*ODD_TEXTS, *copies, *(prose(i, 5 + i) for i in range(60)), "Été ÉTÉ 12a-b_c", "ΣÉ été"]
    items = [(i, t) for i, t in enumerate([prose(1, 40), "the THE word x", None, "", "Été b c 12A", "unknownterm", prose(2, 99)])]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string").selectExpr("*", "1 AS doc_id", "2 AS score")
    found = search.search(documents(spark, texts), table, item_terms=item_terms).collect()
    assert sorted(map(tuple, found)) == sorted(by_formula(texts, items))


def test_sums_beyond_doubles_stay_exact():
    weights = np.array([[3 * 10**9, 5 * 10**9, 7, 10**10]])
    tiles = search.vocabulary_tiles(weights)
    assert [(t.start, t.stop) for t in tiles] == [(0, 3), (3, 4)]
    impacts = np.array([[999_999.0], [999_983.0], [1.0], [999_999.0]])
    total = sum(search.product(weights[:, t], impacts[t]) for t in tiles)
    assert total.item() == sum(int(w) * int(i) for w, i in zip(weights[0], impacts[:, 0], strict=True))


def test_tables_without_rows_and_missing_ids(spark):
    docs = documents(spark, ["a b", "a"]).replace({1: None}, subset=["doc_id"])
    items = spark.createDataFrame([(None, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search.search(docs, items).collect()] == [(None, 1, None), (None, 2, 0)]
    assert search.search(docs, items.limit(0)).collect() == []
    assert search.search(docs.limit(0), items).collect() == []
