import corpus_pipeline
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import mixing


def test_stages_filter_order_and_encode(spark, tmp_path):
    texts = [*ODD_TEXTS, *[prose(i, 200) for i in range(40)], prose(1, 200), prose(1, 200).replace(" ", "  ")]
    docs = documents(spark, texts, sources=["a", "b"] * (len(texts) // 2))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    copies = {len(ODD_TEXTS) + 1, len(texts) - 2, len(texts) - 1}
    assert len(found) == len(kept) == 40 and len(kept & copies) == 1
    assert all(r.restored for r in found)


def test_all_stages_but_the_last_keep_the_columns(spark):
    docs = documents(spark, [prose(i, 60) for i in range(6)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_order_of_the_mix_outlasts_several_files(spark, tmp_path):
    sources = ["a"] * 300 + ["b"] * 90 + ["c"] * 30
    docs = documents(spark, [prose(i, 1 + i % 50) for i in range(len(sources))], sources=sources)
    mixed = corpus_pipeline.mix(spark, docs, "")
    want = [r.doc_id for r in mixed.collect()]
    # Later files are larger, and a scan reads the largest first.
    for part in range(4):
        rows = want[len(want) * part**2 // 16:len(want) * (part + 1) ** 2 // 16]
        docs.where(docs.doc_id.isin(rows)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    found.write.parquet(f"{tmp_path}/encoded")
    again = spark.read.parquet(f"{tmp_path}/encoded").orderBy("position")
    assert [r.doc_id for r in found.collect()] == [r.doc_id for r in again.collect()] == want
    places = {r.doc.doc_id: r.position for r in mixing.mix_sources(docs).collect()}
    assert {r.doc_id: r.position for r in again.collect()} == places
