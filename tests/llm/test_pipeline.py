"""The corpus pipeline over whole tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tracehound.sources.tables import read_table


def test_pipeline_keeps_clean_documents_and_numbers_their_tokens(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = read_table(spark, folder, "documents")
    kept, known = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert len(rows) > 0.5 * len(known) and {r.doc_id for r in rows} <= known
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
