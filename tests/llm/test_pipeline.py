from collections import Counter

import pytest

import corpus_pipeline
from quotekeep.workspace import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_packing import expected_segments, unpack_segments

SCHEMA = "doc_id long, text string, source string, score string, shard int"
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 90)) for doc_id in range(300)
]
# Deliberately bad inputs: all-uppercase texts, duplicates, and a text that overlaps the benchmark.
UPPERCASE_DOCS = [
    (doc_id, generate_text(doc_id, 100).upper()) for doc_id in range(300, 360)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[5],
    (400, CLEAN_DOCS[6][1]),
    (401, CLEAN_DOCS[7][1] + " Once more."),
    (None, CLEAN_DOCS[8][1]),
]
CONTAMINATED_DOC = (500, generate_text(500, 72) + " " + generate_text(777, 24))


def write_folder(spark, folder, rows) -> str:
    document_rows = [
        (doc_id, text, ("a", "b", None)[len(text or "") % 3], "extra", None)
        for doc_id, text in rows
    ]
    labels = [*((doc_id, 1) for doc_id in range(200)), (300, 0), (301, None), (None, 1)]
    tables = {
        "documents": (document_rows, SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (
            [(1, generate_text(777, 36)), (2, None)],
            "item_id long, text string",
        ),
    }
    for name, table in tables.items():
        documents(spark, *table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    folder = write_folder(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *UPPERCASE_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS,
        ],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        outputs[name] = Counter(map(tuple, docs.select("doc_id", "text").collect()))

    edge_cases = Counter(EDGE_CASE_ROWS)
    assert outputs["quality"] - edge_cases == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    )
    assert outputs["near_duplicates"] - edge_cases == Counter(
        [*CLEAN_DOCS, CONTAMINATED_DOC]
    )
    assert outputs["near_duplicates"] - outputs["decontamination"] == Counter(
        [CONTAMINATED_DOC]
    )
    assert set(outputs["mixing"]) <= set(outputs["decontamination"]) and set(
        outputs["mixing"].values()
    ) == {1, 2}
    assert outputs["mixing"].total() == pytest.approx(1.5 * len(CLEAN_DOCS), rel=0.1)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert unpack_segments(packed) == expected_segments(
        outputs["mixing"].elements(), library_ids, 2048
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
