import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from text_samples import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

from airepi.llm import merges

MIXED = [
    "Don't 12½ 'S x's!!'re", "ΑΣ ΟΔΟΣ", "éx 한", "a<|endoftext|>b<|startoftext|>", " a\x85b\x1cc",
    "日本語の長い文章" * 40, "😀" * 90, "=" * 500, "hello" * 99 + " " + "12345" * 50, "İstanbul ǅ ß", prose(1, 400, "de"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def vocabulary():
    return merges.load_vocabulary()


def by_library(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("part_chars", [7, 300, 1 << 16])
def test_tokens_and_texts_equal_those_of_the_tokenizers_library(spark, library, part_chars):
    texts = [*ODD_TEXTS, *MIXED, "same", "same"]
    encoded = merges.encode_documents(documents(spark, texts), part_chars=part_chars)
    found = {r.doc_id: (r.token_ids, r.text) for r in merges.decode_documents(encoded).collect()}
    assert found == {i: by_library(library, text) for i, text in enumerate(texts)}


@settings(max_examples=300, deadline=None)
@given(st.text("abenot's", min_size=1, max_size=60), st.integers(1, 59))
def test_any_cut_joins_to_the_tokens_of_the_whole(vocabulary, library, word, cut):
    word = word.replace("'", "")
    left, right = word[:cut], word[cut:]
    if left and right:
        joined = vocabulary.join(vocabulary.word(left, ended=False), vocabulary.word(right))
        assert joined == library.encode(word, add_special_tokens=False).ids


def test_windows_grow_only_around_the_join(vocabulary):
    halves = ["x".join(prose(seed, 2000).split()) for seed in (1, 2)]
    seen = []
    merge = vocabulary.merge
    left, right = vocabulary.word(halves[0], ended=False), vocabulary.word(halves[1])
    vocabulary.merge = lambda symbols: seen.append(len(symbols)) or merge(symbols)
    try:
        joined = vocabulary.join(left, right)
    finally:
        del vocabulary.merge
    assert joined == vocabulary.word("".join(halves))
    assert max(seen) < 200


def test_missing_ids_and_tables_without_rows(spark):
    encoded = spark.createDataFrame([(1, None), (None, [])], "doc_id long, token_ids array<int>")
    assert [r.text for r in merges.decode_documents(encoded).collect()] == ["", ""]
    assert merges.encode_documents(documents(spark, [])).count() == 0
