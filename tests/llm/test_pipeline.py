import os

import corpus_pipeline
from stratum.llm.tables import run_folder, stored

PROSE = "Old boats lie in the harbour while people walk along the quay and talk about the weather of the day"
JUNK = "BUY!! " * 120


def test_all_stages_on_odd_rows(spark, tmp_path):
    # Made-up documents: repeated and missing ids, a column that clashes, and a leaked item.
    item = "A farmer has twelve sheep and sells five of them at the market before noon, so how many sheep are left at home"
    rows = [(i, f"{PROSE}, said visitor number {i}. " + " ".join(f"word{i}n{k}" for k in range(80)), "en", "s", 0, "x") for i in range(60)]
    rows += [(i, f"{JUNK} {i}", "en", "s", 0, "x") for i in range(100, 130)]
    rows += [(None, JUNK + "none", "en", "s", 0, "x"), (None, rows[0][1], "en", "s", 0, "x"), (3, JUNK + "same id", "en", "s", 0, "x"),
             (200, f"{item}. " + " ".join(f"more{k}" for k in range(30)), "en", "s", 0, "x"), (201, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, cut string").write.parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(4, 60), *range(100, 130)]], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark"))

    docs, folder, kept = spark.read.parquet(str(tmp_path / "documents")), run_folder(spark, "test-pipeline"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), folder, name.replace(" ", "-"))
        kept[name] = [r.doc_id for r in docs.collect()]
        assert name == "packing" or docs.columns == columns
    good = set(range(60))
    assert good <= set(kept["quality"]) and not set(range(100, 130)) & set(kept["quality"])
    assert kept["quality"].count(None) == 1 and kept["quality"].count(3) == 1
    assert None not in kept["near duplicates"] and good <= set(kept["near duplicates"])
    assert 200 in kept["repeated passages"] and 200 not in kept["decontamination"]
    assert set(kept["packing"]) == set(kept["decontamination"])


def test_empty_tables(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(os.path.join(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cutting_repeats_computes_each_text_once(spark):
    docs = spark.createDataFrame([(1, "made-up text", "en", "web", 12)], "doc_id long, text string, lang string, source string, n_chars long")
    cut = dict(corpus_pipeline.STAGES)["repeated passages"](spark, docs, "")
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 2


def test_passages_are_cut_by_their_number_of_words(spark):
    # Made-up words: 55 of them take 330 bytes, 45 take 270.
    long, short = " ".join(f"one{k:02}" for k in range(55)), " ".join(f"two{k:02}" for k in range(45))
    texts = [f"{' '.join(f'a{i}b{k}' for k in range(30))} {shared} {' '.join(f'c{i}d{k}' for k in range(30))}"
             for i, shared in enumerate([long, long, short, short])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    cut = {r.doc_id: r.text for r in dict(corpus_pipeline.STAGES)["repeated passages"](spark, docs, "").collect()}
    assert [cut[i] == texts[i] for i in range(4)] == [False, False, True, True]
    assert all("one" not in cut[i] and f" a{i}b28 " in cut[i] and f" c{i}d1 " in cut[i] for i in (0, 1))
