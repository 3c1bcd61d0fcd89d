"""The corpus pipeline from documents to sequences, stage by stage."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from clickweave.llm.tables import documents


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001):
    docs = documents(spark, sf0001)
    kept = [{r["doc_id"]: r["text"] for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "test")
        assert docs.columns == documents(spark, sf0001).columns, name
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    start, good, fewer_lines, single, redacted = kept
    assert good.items() < start.items()
    assert fewer_lines.keys() == good.keys() and all(
        set((text or "").split("\n")) <= set((good[i] or "").split("\n")) | {""} for i, text in fewer_lines.items())
    assert single.items() < fewer_lines.items()
    words = [" ".join((text or "").split()) for text in single.values()]
    assert len(set(words)) == len(words)
    assert redacted.keys() == single.keys() and redacted != single

    ends = defaultdict(int)
    for piece in corpus_pipeline.run(spark, sf0001).collect():
        ends[piece["doc_id"]] += piece["length"]
        assert piece["doc_tokens"] >= piece["start"] + piece["length"]
    assert ends.keys() == redacted.keys()
