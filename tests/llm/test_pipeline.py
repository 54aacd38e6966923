"""The corpus pipeline on small folders of tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from quarry.llm import near_dup, quality, queries, toxicity


def test_stages_keep_their_promises(spark, small_dir):
    docs = queries.documents(spark, small_dir)
    columns = docs.columns
    assert [name for name, _ in P.STAGES] == ["toxicity", "quality rules", "near-duplicates", "source mixture", "BPE encoding"]
    for _, stage in P.STAGES[:3]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == columns
        assert 0 < kept.count() <= docs.count() and kept.exceptAll(docs).count() == 0
        docs = kept
    out = P.run(spark, small_dir)
    assert out.columns == [*columns, "token_ids"]
    assert out.count() > 0 and out.where("size(token_ids) = 0").count() == 0
    assert P.encode(spark, out, small_dir).columns == [*columns, "token_ids", "new_token_ids"]


@pytest.mark.parametrize("empty", [True, False])
def test_stages_decide_on_odd_tables(spark, small_dir, odd_dir, empty):
    docs = queries.documents(spark, odd_dir)
    docs = docs.limit(0) if empty else docs.unionByName(docs.limit(50))
    model = queries.toxicity_model(spark, small_dir)
    clean = P.drop_toxic(spark, docs, small_dir)
    assert clean.count() == docs.where(toxicity.score(F.col("text"), model) < toxicity.CUTOFF).count()

    good = P.keep_quality(spark, docs, small_dir)
    kept = Counter(r.doc_id for r in quality.quality_report(docs).where("kept").collect())
    assert Counter(r.doc_id for r in good.collect()) == kept

    classes = {r.class_id for r in near_dup.near_duplicates(docs).collect()}
    assert P.drop_near_duplicates(spark, docs, small_dir).count() == len(classes)

    mixed, encoded = P.mix_sources(spark, docs, small_dir), P.encode(spark, docs, small_dir)
    assert mixed.where("text IS NULL OR trim(text) = ''").count() == 0 and (mixed.count() == 0) == empty
    assert encoded.count() == docs.count() and encoded.where("(size(token_ids) = 0) <> (coalesce(text, '') = '')").count() == 0
