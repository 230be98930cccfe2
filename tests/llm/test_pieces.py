import numpy as np
import pytest
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import encoding, language, pieces

WORDS = ["Hello world", "if a:\n" + " " * 16 + "b  =   1" + " " * 37 + "# c\n  ", "  a\t\n\n ▁x😀 é", "internationalization", "Übergrößen, naïve!", "a", prose(3, 30)]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def by_text(vocabulary):
    found = {t: i for i, t in enumerate(vocabulary.texts) if len(t) > 1}
    return found | {bytes([b]): int(i) for b, i in enumerate(vocabulary.of_byte)}


def test_trie_finds_every_key_and_nothing_else():
    keys = {b"a": 1, b"ab": 2, b"abc": 3, b"b": 4, b"\xfe\xff": 5, b"zz": 6}
    trie = pieces.build_trie(keys)

    def find(text):
        state = 0
        for byte in text:
            to = trie.base[state] + byte
            if trie.check[to] != state or to == 0:
                return -1
            state = to
        return trie.piece[state]

    assert {k: find(k) for k in keys} == keys
    assert [find(t) for t in (b"", b"abcd", b"z", b"ac", b"\xfe")] == [-1] * 5


def test_viterbi_finds_the_best_of_all_segmentations(vocabulary, by_text):
    for text in WORDS:
        whole = pieces.SPACE + text.encode().replace(b" ", pieces.SPACE)
        best = [0.0] + [-np.inf] * len(whole)
        for end in range(1, len(whole) + 1):
            best[end] = max(best[i] + vocabulary.scores[by_text[whole[i:end]]] for i in range(end) if whole[i:end] in by_text)
        found, _ = encoding.encode_texts(vocabulary, [text.encode()])
        assert b"".join(vocabulary.texts[i] for i in found) == whole
        assert vocabulary.scores[found].sum() == pytest.approx(best[-1])


def test_runs_of_spaces_are_single_pieces(vocabulary):
    found, _ = encoding.encode_texts(vocabulary, [b" " * 15])
    assert [vocabulary.texts[i] for i in found] == [pieces.SPACE * 16]


def test_forward_sums_over_all_segmentations(vocabulary, by_text):
    probs = np.exp(vocabulary.scores)[:, None]
    words = [w for text in WORDS for w in language.lower_words(text.encode())]
    scores = language.word_scores(vocabulary, words, language.scaled_pieces(vocabulary, probs))[:, 0]
    for word, score in zip(words, scores, strict=True):
        total = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            total[end] = sum(total[i] * probs[by_text[word[i:end]], 0] for i in range(end) if word[i:end] in by_text)
        assert score == pytest.approx(np.log(total[-1]))


def test_long_words_and_rare_scripts_are_scored_exactly(vocabulary, by_text, monkeypatch):
    monkeypatch.setattr(language, "WINDOW", 100)
    probs = np.exp(vocabulary.scores)[:, None] * [1, 0.5]
    texts = ["日本語の文章には空白がない" * 40, "x" * 3000, "internationalization" * 30, "ꙮ𐍈ꙮ𐍈" * 12, "short", "ᚠᛇᚻ" * 200]
    words = [w for text in texts for w in language.lower_words(text.encode())]
    assert len(words) == len(texts)
    scores = language.word_scores(vocabulary, words, language.scaled_pieces(vocabulary, probs))
    for word, found in zip(words, scores, strict=True):
        for model in (0, 1):
            total = [0.0] + [-np.inf] * len(word)
            for end in range(1, len(word) + 1):
                fits = [i for i in range(max(0, end - 60), end) if word[i:end] in by_text]
                total[end] = np.logaddexp.reduce([total[i] + np.log(probs[by_text[word[i:end]], model]) for i in fits])
            assert found[model] == pytest.approx(total[-1])


def test_expected_pieces_are_the_same_in_logarithms(vocabulary, monkeypatch):
    words = language.lower_words(prose(4, 50).encode())
    counts = np.arange(2 * len(words)).reshape(-1, 2)
    scaled = language.scaled_pieces(vocabulary, np.exp(vocabulary.scores)[:, None])
    plain = language.expected_pieces(vocabulary, words, counts, scaled)
    monkeypatch.setattr(language, "WORD_BYTES", 4)
    monkeypatch.setattr(language, "WINDOW", 3)
    assert language.expected_pieces(vocabulary, words, counts, scaled) == pytest.approx(plain)


def test_expected_pieces_make_up_the_words(vocabulary):
    words = language.lower_words(prose(4, 50).encode())
    scaled = language.scaled_pieces(vocabulary, np.exp(vocabulary.scores)[:, None])
    uses = language.expected_pieces(vocabulary, words, np.full((len(words), 1), 3), scaled)[:, 0]
    assert sum(n * len(vocabulary.texts[i]) for i, n in enumerate(uses) if n) == pytest.approx(3 * sum(map(len, words)))


def test_every_text_is_restored(spark):
    texts = [*ODD_TEXTS, *WORDS, "\x00\x01 nul", "trailing ", "▁▁ marker", "日本語 текст"]
    encoded = encoding.encode_documents(documents(spark, texts))
    rows = {r.doc_id: r for r in encoding.decode_documents(encoded).collect()}
    assert {i: r.text for i, r in rows.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.restored for r in encoded.collect())
    assert encoding.encode_documents(documents(spark, [])).count() == 0


def test_languages_of_unseen_texts(spark):
    langs = [lang for lang in ("en", "de", "fr") for _ in range(20)]
    train = documents(spark, [prose(i, 60, lang) for i, lang in enumerate(langs)], [*langs[:-1], None])
    texts = [prose(i + 1000, 12, lang) for i, lang in enumerate(langs)]
    found = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), train).collect()}
    assert [found[i].lang_pred for i in range(len(langs))] == langs
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_and_without_training(spark):
    train = documents(spark, ["the thing", "der ding"], ["en", "de"])
    odd = language.identify_languages(documents(spark, [*ODD_TEXTS, "123 !?", "THE"]), train).collect()
    und = {r.doc_id for r in odd if r.lang_pred == "und"}
    assert und == {0, 1, 2, 3, len(ODD_TEXTS)}
    nothing = language.identify_languages(documents(spark, ["the"]), train.limit(0)).collect()
    assert [(r.lang_pred, r.score) for r in nothing] == [("und", 0.0)]
    assert language.identify_languages(documents(spark, []), train).count() == 0
