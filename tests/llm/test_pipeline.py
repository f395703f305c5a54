"""End-to-end pipeline tests on a synthetic corpus with known toxic, duplicate and contaminated documents."""

import numpy as np

import corpus_pipeline
from coppice.llm.frames import stored
from coppice.runtime import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 120) for doc_id in range(100, 260)}
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id, 60)} you stupid idiot" for doc_id in range(300, 330)
}
# 400 is a near duplicate of a clean document. 401 is a near duplicate of a toxic one but is itself clean, so it is kept.
NEAR_DUPLICATE_DOCS = {400: f"{CLEAN_DOCS[100]} more", 401: prose(300, 60)}
CONTAMINATED_DOCS = {
    500: f"{prose(500, 40)} {BENCHMARK_ITEM.replace(' ', ' also ', 2)} {prose(501, 40)}"
}


def write_tables(spark, data_dir, rows):
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS][::2]
    ]
    with_conflicting_columns(make_docs_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path, tokenize):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *EDGE_CASE_ROWS,
            *(
                CLEAN_DOCS | TOXIC_DOCS | NEAR_DUPLICATE_DOCS | CONTAMINATED_DOCS
            ).items(),
        ],
    )
    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    *filters, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stored(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in filtered_df.collect()}
        )
        docs = filtered_df
    assert removed_ids == [set(TOXIC_DOCS), {None, 6, 400}, set(CONTAMINATED_DOCS)]

    texts = EDGE_CASE_TEXTS | CLEAN_DOCS | NEAR_DUPLICATE_DOCS
    token_bytes = b"".join(
        row.ids
        for row in packing_stage(spark, docs, data_dir)
        .sort("sequence_id", "offset")
        .collect()
    )
    expected = [
        token
        for doc_id in sorted(texts.keys() - {6, 400})
        for token in tokenize(texts[doc_id])
    ]
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
