"""The corpus pipeline from raw documents to piece ids, on made-up rows."""

import corpus_pipeline


def _document(i, words=80):
    return " ".join(f"w{i}x{k}" for k in range(words))


def test_every_stage_takes_effect(spark, tmp_path):
    # Good texts, a near copy and an exact repeat, and texts that the quality rules reject; one row lacks all but its id.
    rows = [(i, _document(i), "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(50, _document(4) + " end", "en", "s1", 1), (5, _document(5), "en", "s2", 1),
             (60, "too short", "en", "s0", 1), (61, None, None, None, None), (62, "again " * 90, "en", "s0", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert ids and ids <= set(range(30))
    assert all(len(r.pieces) > 80 and r.pieces_restored and 0 <= r.position <= 1 for r in out)
    assert max(sum(r.doc_id == i for r in out) for i in ids) <= 3


def test_empty_documents_pass_through(spark, tmp_path):
    for name, kind in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                       ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
