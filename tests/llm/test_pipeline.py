"""Tests that each pipeline stage drops the bad rows injected for it and keeps clean documents."""

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows
from tests.support import read_table_rows


def test_each_stage_drops_only_its_injected_rows(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_table_rows(sample, "labels")
    }
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, sample).collect()}
    clean_ids = {doc_id for doc_id, label in labels.items() if label == (1, 0)}
    assert len(packed_ids & clean_ids) > 0.75 * len(clean_ids)
    assert len(packed_ids & labels.keys() - clean_ids) < 0.1 * len(
        labels.keys() - clean_ids
    )

    clean_rows = [
        (doc_id, texts[doc_id])
        for doc_id in sorted(packed_ids & clean_ids)
        if 900 < len(texts[doc_id]) < 3000
    ][:20]
    # The low-quality text and insults are synthetic test data.
    injected_by_stage = {
        "quality": [(2000, clean_rows[0][1].replace(" ", "### "))],
        "toxicity": [
            (2001, clean_rows[1][1] + " 1d10t s t u p i d m0r0n looooser" * 2)
        ],
        "near_duplicates": [
            (2002, clean_rows[2][1]),
            (2003, clean_rows[3][1] + " the end"),
            clean_rows[4],
        ],
        "decontamination": [(2004, read_table_rows(sample, "benchmark")[0]["text"])],
    }
    docs = documents(
        spark, clean_rows + [row for rows in injected_by_stage.values() for row in rows]
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = docs.collect()
        for row in documents(spark, injected_by_stage[name]).collect():
            expected.remove(row)
        docs = spark.createDataFrame(stage(spark, docs, sample).toArrow())
        assert sorted(docs.collect()) == sorted(expected), name


def test_stages_handle_edge_cases_and_empty_input(spark, sample):
    docs = documents(spark, edge_case_rows())
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sample).collect() == []
        output_df = spark.createDataFrame(stage(spark, docs, sample).toArrow())
        if name == "packing":
            assert output_df.filter("piece = 0").count() == docs.count() > 0
        else:
            assert output_df.columns == docs.columns and set(
                output_df.collect()
            ) <= set(docs.collect())
        docs = output_df
