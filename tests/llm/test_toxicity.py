import numpy as np
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import toxicity


def labelled(spark, count=240):
    """Prose with made-up rude words in every third text; ``harsh`` ones have a second word too."""
    texts = [prose(i, 40) + (" grumbled you" if i % 3 == 0 else "") + (" snarls." if i % 6 == 0 else "") for i in range(count)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 6 == 0)) for i in range(count)], "doc_id long, rude int, harsh int")
    return texts, labels


def test_unseen_texts_are_classified(spark):
    texts, labels = labelled(spark)
    new = [*ODD_TEXTS, prose(900, 50), "GRUMBLED! " + prose(901, 50), prose(902, 30) + " (grumbled) snarls"]
    docs = documents(spark, texts + new)
    rows = {r.doc_id - len(texts): r for r in toxicity.toxic_categories(docs, labels, ["rude", "harsh"], words=20).collect()}
    assert [(rows[i].p_rude > 0.5, rows[i].p_harsh > 0.5) for i in range(len(new))] == [
        *[(False, False)] * (len(ODD_TEXTS) + 1), (True, False), (True, True)
    ]


def test_later_models_see_earlier_probabilities():
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(600), rng.integers(0, 2, (600, 6))])
    first = x[:, 1] + x[:, 2] > 1
    models = toxicity.fit_chain(x, np.column_stack([first, ~first]).astype(float))
    assert [len(m) for m in models] == [7, 8]
    found = toxicity.predict_chain(x, models)
    assert ((found[:, 0] > 0.5) == first).all() and ((found[:, 1] > 0.5) == ~first).all()
    assert models[1][-1] < -1


def test_training_rows_are_bounded_and_the_same_every_time(spark):
    texts, labels = labelled(spark)
    docs = documents(spark, texts)
    train = lambda d: toxicity.train(d, labels, ["harsh", "rude"], 2, 50, 20)
    (words, models), (again, same) = train(docs), train(docs.repartition(5))
    assert words.tolist() == again.tolist() and all(np.allclose(a, b) for a, b in zip(models, same, strict=True))


def test_without_labels_or_documents(spark):
    docs, none = documents(spark, ["a", None]), labelled(spark, 0)[1]
    assert [tuple(r)[1:] for r in toxicity.toxic_categories(docs, none, ["rude"]).collect()] == [(0.0,)] * 2
    assert toxicity.toxic_categories(documents(spark, []), none, ["rude"]).count() == 0


def test_kinds_are_texts_that_share_words():
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(400), rng.integers(0, 2, (400, 5)), np.zeros((400, 4))])
    member = np.arange(400) < 90
    x[:50, 6:8] = 1
    x[50:90, 8:] = 1
    kinds = toxicity.find_kinds(x, member, 2)
    assert (kinds[member].sum(axis=1) == 1).all() and not kinds[~member].any()
    assert len(np.unique(kinds[:50], axis=0)) == len(np.unique(kinds[50:90], axis=0)) == 1 and kinds[0, 0] != kinds[60, 0]
    assert not toxicity.find_kinds(x, member & False, 2).any() and toxicity.find_kinds(x, member, 0).shape == (400, 0)


def test_the_verdict_rests_on_the_kinds_before_it(spark):
    texts, labels = labelled(spark)
    docs = documents(spark, texts)
    telling, models = toxicity.train(docs, labels, ["rude"], 2, 1000, 20)
    x = toxicity.inputs([np.unique(toxicity.word_groups([t.encode()])[0]) for t in texts], telling)
    whole = toxicity.predict_chain(x, models)[:, -1]
    alone = toxicity.predict(x, models[-1][:x.shape[1]])
    assert (models[-1][x.shape[1]:] > 0.1).all() and np.abs(whole - alone).max() > 0.01
    assert ((whole > 0.5) == (np.arange(len(texts)) % 3 == 0)).all()
    rows = {r.doc_id: r for r in toxicity.toxic_categories(docs, labels, ["rude"], kinds=2, training_rows=1000, words=20).collect()}
    assert np.allclose([rows[i].p_rude for i in range(len(texts))], whole)
