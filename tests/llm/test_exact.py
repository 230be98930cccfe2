import hashlib
import itertools
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import exact


def expected(rows):
    """Groups of equal texts by comparing all of them."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    keep = {key: (min(members)[1], len(members)) for key, members in groups.items()}
    for doc_id, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        yield doc_id, *keep[key], keep[key][0] == doc_id, hashlib.sha256(key.encode()).hexdigest()


def test_groups_equal_a_comparison_of_all_texts(spark):
    texts = [*ODD_TEXTS, "same  text\nhere", "sametexthere", prose(1, 30_000), prose(1, 30_000) + "!", prose(1, 30_000)]
    found = exact.exact_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == sorted(expected(list(enumerate(texts))))


def test_parts_combine_to_the_hash_of_the_whole():
    data = prose(2, 40_000).encode()
    for size in (1, 7, exact.CHUNK_BYTES):
        short = data[:500] if size < 8 else data
        parts = [exact.part_hash(short[i:i + size]) for i in range(0, len(short), size)]
        assert reduce(exact.join, parts) == exact.fingerprint(short)[0]
    left, right = exact.fingerprint(data[:99_000])[0], exact.fingerprint(data[99_000:])[0]
    assert exact.join(left, right) == exact.fingerprint(data)[0]


def test_hash_is_the_polynomial_it_claims_to_be():
    data = b"polynomial"
    want = [sum((c + 1) * b ** (len(data) - 1 - i) for i, c in enumerate(data)) % int(m)
            for b, m in zip(exact.BASES, exact.MODULI, strict=True)]
    assert exact.part_hash(data) == (len(data), *want)


@pytest.mark.parametrize("residue, groups", [(lambda chunk: 0, 3), (lambda chunk: hash(chunk) % 10**6, 3), (id, 0)])
def test_fingerprints_choose_and_chunks_decide(spark, monkeypatch, residue, groups):
    texts = ["a b", "ab", "ba", "c", "c", "d", None, ""]
    if not groups:  # equal texts that had different fingerprints would not be compared
        monkeypatch.setattr(exact, "fingerprint", lambda data, n=itertools.count(): ((len(data), next(n), 0), [data]))
    else:
        monkeypatch.setattr(exact, "part_hash", lambda chunk: (len(chunk), residue(chunk), 0))
    sizes = [r.group_size for r in exact.exact_duplicates(documents(spark, texts).coalesce(1)).collect()]
    assert sizes.count(2) == 2 * groups


def test_dropping_keeps_columns_and_one_of_each_group(spark):
    docs = documents(spark, ["a b", "ab", None, "", "c"])
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_empty_table(spark):
    assert exact.exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("from_files", [False, True])
def test_one_row_is_kept_of_repeated_rows_and_missing_ids(spark, tmp_path, from_files):
    docs = documents(spark, ["a b", "ab", "c", "d", "d", "e"]).replace({4: 2}, subset=["doc_id"])
    docs = docs.withColumn("doc_id", F.when(F.col("text").isin("ab", "e"), None).otherwise(F.col("doc_id")))
    twice = docs.union(docs)
    assert exact.exact_duplicates(twice).where("kept").count() == 4
    # "c" and a copy of "d" share the id 2; "ab" and "e" have none.
    rows = twice
    if from_files:
        rows.write.parquet(f"{tmp_path}/rows")
        rows = spark.read.parquet(f"{tmp_path}/rows")
        assert exact.drop_exact_duplicates(spark.read.parquet(*[f"{tmp_path}/rows"] * 2)).count() == 4
    kept = exact.drop_exact_duplicates(rows).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == ["(0, 'a b')", "(2, 'c')", "(2, 'd')", "(None, 'e')"]
