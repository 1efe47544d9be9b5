"""The corpus pipeline end to end on a made-up corpus."""

import corpus_pipeline

from .corpus import documents, table


def test_stages_keep_columns_and_act(spark, tmp_path):
    docs = table(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    step, counts = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns and step.dtypes == docs.dtypes
        counts.append(step.count())
    assert len(documents()) > counts[0] > counts[1] == counts[2]
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == counts[3] and tokens.filter("n_tokens = 0").count() == 0
