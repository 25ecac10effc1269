"""The corpus pipeline, stage by stage, on a folder of small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, data_root, tokenizer_dir):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert out.columns == docs.columns, name
        counts.append((docs.count(), out.count()))
        docs = out
    assert all(0.5 * before < after for before, after in counts)
    assert counts[0][1] < counts[0][0] and counts[1][1] < counts[1][0]


def test_repeated_ids_lose_only_near_copies(spark, documents):
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.materialize(documents, "test-odd"), "")
    texts = sorted(str(r.text)[:12] for r in kept.collect())
    assert len(texts) == 7 and sum(t.startswith("The quick") for t in texts) == 1


def test_near_copies_do_not_depend_on_how_files_are_split(spark, monkeypatch):
    rows = [(i, f"text {i} " + " ".join(f"w{i}x{j}" for j in range(30))) for i in range(12)]
    docs = corpus_pipeline.materialize(spark.createDataFrame(rows + rows[:6], "doc_id bigint, text string").repartition(9), "test-splits")
    search = corpus_pipeline.find_near_copies

    def search_then_split_anew(*args, **named):
        found = corpus_pipeline.materialize(search(*args, **named), "test-found")
        spark.conf.set("spark.sql.files.minPartitionNum", "100")
        spark.conf.set("spark.sql.files.openCostInBytes", "64m")
        return found

    monkeypatch.setattr(corpus_pipeline, "find_near_copies", search_then_split_anew)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(r.doc_id for r in kept) == list(range(12))


def test_short_items_only_drop_documents_that_are_one(spark, documents, tmp_path):
    items = [(1, "same id"), (2, "No id, here"), (3, "over the lazy dog near the old stone")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [r.text for r in corpus_pipeline.drop_leaks(spark, documents, str(tmp_path)).collect()]
    assert len(kept) == documents.count() - 4
    assert "another text under the same id" in kept and "no id here" not in kept
