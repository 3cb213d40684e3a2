"""The stages in order, on made-up documents of which each stage has to reject some."""

import random

import corpus_pipeline
from test_models import text, toxic_corpus


def test_each_stage_rejects_its_own(spark, tmp_path):
    toxic, labels = toxic_corpus()
    r = random.Random(21)
    clean = [(1000 + i, text(r, 60)) for i in range(300)]
    item = text(r, 30)
    rows = toxic + clean + [(2000, clean[0][1]), (2001, clean[1][1] + " end"), (2002, text(r, 20) + item + text(r, 20)), (2003, text(r, 60).upper()),
                            (1005, clean[5][1]), (2004, None)]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    # Two more items are ordinary words that clean documents hold.
    spark.createDataFrame([(1, item), (2, clean[7][1].split()[3]), (3, " ".join(clean[8][1].split()[:2]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        left[name] = sorted(row.doc_id for row in docs.collect())
        assert name == "encoding" or docs.columns == columns
    gone = lambda a, b: set(left[a]) - set(left[b])
    assert not {i for i, _, bad in labels if bad} & set(left["toxicity"]) and len(left["toxicity"]) == len(rows) - 200
    assert gone("toxicity", "quality") == {2003, 2004}
    assert gone("quality", "near duplicates") == {2000, 2001} and left["near duplicates"].count(1005) == 1
    assert gone("near duplicates", "benchmark leaks") == {2002}
    assert left["encoding"] == left["benchmark leaks"]
    assert sorted(row.doc_id for row in corpus_pipeline.run(spark, folder).collect()) == left["encoding"]


def test_stages_take_no_rows_and_columns_of_any_name(spark, tmp_path):
    folder = str(tmp_path)
    _, labels = toxic_corpus()
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "an item of some words that no document holds at all")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, predicted int, keep boolean, component_id long, item_id long, score double")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, folder)
        assert left.collect() == [] and (name == "encoding" or left.columns == docs.columns), name
