import corpus_pipeline
from tests.llm.rows import documents, with_odd_rows


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    own = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(4)]
    shared = " ".join(f"common{j}" for j in range(60))
    quoted = " ".join(f"item{j}" for j in range(12))
    texts = [own[0], own[0], f"{own[1]} {shared}", f"{own[2]} {shared}", f"{own[3]} {quoted}", "123 456", None]
    docs = with_odd_rows(documents(spark, texts, ["en"] * 7)).drop("score", "n_words", "id", "fingerprint", "hits", "removed")
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, at = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path))
        at[name] = kept.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
    ids = {name: {r["doc_id"] for r in rows} for name, rows in at.items()}
    assert ids["language identification"] == {0, 1, 2, 3, 4}
    assert ids["near-duplicate removal"] == {0, 2, 3, 4} == ids["repeated passages"]
    assert {r["text"].split()[-1] for r in at["repeated passages"] if r["doc_id"] == 3} == {"w2x79"}
    assert ids["tokens"] == {0, 2, 3} and all(r["exact"] for r in at["tokens"])
