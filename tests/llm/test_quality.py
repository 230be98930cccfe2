import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import quality


def plain_measures(text):
    """The measures by their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_base_rule(spark):
    texts = [*ODD_TEXTS, "a\nb\na\n\n\n \nb", "é # $ <b>| x\xa0y", prose(1, 80) + " one two three four five" * 2, *[prose(i, 40) for i in range(20)]]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = plain_measures(text)
        assert tuple(rows[i][m] for m in quality.MEASURES) == want
        assert rows[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (rows[i].base_failed and rows[i].kept)


def test_noise_is_rejected_and_prose_kept(spark):
    clean = [prose(i, 150, lang) for i in range(60) for lang in ("en", "de")]
    noise = ["".join(np.random.default_rng(i).choice(list("qxzjkv#9@; "), 900)) for i in range(3)]
    langs = ["en", "de"] * 60 + ["en", "de", "en"]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, clean + noise, langs)).collect()}
    assert all(rows[i].kept for i in range(len(clean)))
    assert not any(rows[len(clean) + i].kept for i in range(len(noise)))


def test_ngrams_do_not_cross_texts():
    texts = [b"ab", b"", b"abc d", b"\n"]
    keys, starts = quality.ngram_keys(texts)
    assert starts.tolist() == [0, 2, 2, 7, 8]
    for i, text in enumerate(texts):
        alone, _ = quality.ngram_keys([text])
        assert keys[starts[i]:starts[i + 1]].tolist() == alone.tolist()


def test_model_is_a_distribution_and_prefers_what_it_has_seen():
    text = prose(5, 3000).encode()
    keys, _ = quality.ngram_keys([text])
    levels = quality.kneser_ney(*np.unique(keys, return_counts=True))
    for context in [int(k) >> 6 for k in keys[:5]] + [63 << 12 | 62 << 6 | 61]:
        nexts = np.arange(quality.CLASSES, dtype=np.int32) | (context << 6)
        assert np.exp(quality.log_probabilities(levels, nexts)).sum() == pytest.approx(1, abs=1e-6)
    other, _ = quality.ngram_keys([b"zqxj vkzq"])
    assert quality.log_probabilities(levels, keys).mean() > quality.log_probabilities(levels, other).mean() + math.log(4)


def test_null_languages_columns_and_empty_table(spark):
    docs = documents(spark, [prose(i, 50) for i in range(9)] + [None], [None] * 10)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 9
    assert quality.quality_verdicts(documents(spark, [])).count() == 0


@pytest.mark.parametrize("from_files", [False, True])
def test_rejected_rows_do_not_take_others_of_their_id_along(spark, tmp_path, from_files):
    docs = documents(spark, [prose(i, 50) for i in range(9)] + ["short"]).replace({9: 3}, subset=["doc_id"])
    unnamed = docs.where("text = 'short'").withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.union(unnamed)
    if from_files:
        rows.write.parquet(f"{tmp_path}/rows")
        rows = spark.read.parquet(f"{tmp_path}/rows")
    kept = quality.keep_good_documents(rows).collect()
    assert sorted(r.text for r in kept) == sorted(prose(i, 50) for i in range(9))
