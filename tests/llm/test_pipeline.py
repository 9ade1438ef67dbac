"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from firmatlas.storage import brief_scratch, new_scratch_path
from tests.llm.corpus import documents, prose
from tests.llm.test_toxicity import LABEL_SCHEMA, make_toxic_text, make_labelled_corpus


def run(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_applies_all_stages_and_packs_clean_documents_once(spark, tmp_path):
    rows, labels = make_labelled_corpus(200)
    clean_doc_ids = [doc_id for doc_id, toxic in labels if not toxic] + [500, None]
    rows += [(500, prose(500, 90), None, None), (None, prose(501, 90))]
    rows += [
        (600, make_toxic_text(600)),
        (601, None),
        (602, prose(602, 80).replace(" ", "$$$ ")),
    ]
    rows += [rows[1], (603, rows[2][1].replace(" ", "  "))]
    with brief_scratch(spark):
        scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
        packed_doc_ids = [
            piece.doc_id
            for piece in run(spark, tmp_path, rows, labels)
            if piece.start == 0
        ]
        assert {path.parent.name for path in scratch_dir.rglob("*.parquet")} == {
            "packing"
        }
    assert sorted(packed_doc_ids, key=str) == sorted(clean_doc_ids, key=str)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
