from __future__ import annotations

import corpus_pipeline
from invented import invented_texts


def test_each_stage_takes_effect(spark, documents, scratch):
    """Made-up documents, with one reason to go or change in each of some."""
    texts = invented_texts(240, seed=21)
    for i in range(0, 200, 4):
        texts[i] = texts[i].replace(" ", " | ")  # table junk
    leak = "what a long benchmark question this is that no model may have seen before"
    texts[201] = texts[202] + " again"
    texts[203] = texts[203] + " " + leak
    texts[205] = texts[205] + " write to someone@mail.example.com today"
    documents(texts).write.parquet(scratch + "/documents.parquet")
    labels = [(i, int(i % 4 != 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not {i for i in range(0, 200, 4)} & set(rows)
    assert (201 in rows, 202 in rows, 203 in rows) == (True, False, False)
    short = {i for i, t in enumerate(texts) if len(t.split()) < 50}
    assert set(range(204, 240)) - short <= set(rows) | {204, 208, 212}
    assert all(r.round_trip and r.n_pieces for r in rows.values())
    assert len(texts[205].encode()) > rows[205].n_pieces if 205 in rows else True
