import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.llm import quality_rules
from stratum.llm.quality_rules import ABSTAIN, BAD, GOOD

PROSE = "A quiet river runs past the old mill and turns south where three roads meet near the market town. "
# Made-up texts, among them some with odd white space and marks.
TEXTS = [
    PROSE * 1, None, "", " \n\t ", "one", "a b c", "a b c a b c", "x x x x x", "a a a b a a a",
    "line\nline\nother\n \n \nline", "no\x0bbreak\x0chere\rend", "word　wide nbsp here", "#1 $5 | * <tag> & 100%",
    "\U0001f600 \U0001f600 \U0001f600 \U0001f600", "same line here\n" * 40, " ".join(f"w{i % 7}" for i in range(3000)),
    " ".join(f"w{i}" for i in range(5000)) + " w0 w1 w2",
]


def _measures(text):
    text = text or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    found = quality_rules.with_measures(docs).orderBy("doc_id").select(quality_rules.MEASURES[:5]).collect()
    assert [tuple(r) for r in found] == [_measures(t) for t in TEXTS]


def test_votes_of_rules_without_labels_part_good_from_bad():
    good, bad = (GOOD, GOOD, GOOD), (BAD, BAD, GOOD)
    model = quality_rules.fit({good: 800, bad: 150, (GOOD, ABSTAIN, BAD): 50})
    assert model.probability(good) > 0.95 > 0.05 > model.probability(bad)
    assert 0.05 < model.probability((ABSTAIN,) * 3) < 0.95
    assert model.bad_if_bad[0] > model.bad_if_bad[2]


def test_one_doubtful_measure_does_not_reject_a_text(spark):
    shout = PROSE.upper().replace(" ", "!! ")
    rows = [(i, PROSE + f"Number {i} stands apart.") for i in range(40)] + [(100 + i, shout + f"{i}!!") for i in range(6)]
    rows += [(200, PROSE + "A list with $ signs, 5$ or 6$."), (None, PROSE), (0, shout)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.good_probability >= 0.5) for r in quality_rules.judged(docs).collect()}
    assert {d for d, k in kept if not k} == {0, *range(100, 106)}
    assert (200, True) in kept and (None, True) in kept and (0, True) in kept


def test_probability_column_equals_the_plain_formula(spark):
    model = quality_rules.VoteModel(0.8, (0.01, 0.2), (0.5, 0.3))
    votes = [(a, b) for a in (GOOD, BAD, ABSTAIN) for b in (GOOD, BAD, ABSTAIN)]
    rows = spark.createDataFrame(votes, "a int, b int").select("a", "b", model.probability_column(["a", "b"]).alias("p")).collect()
    assert all(r.p == pytest.approx(model.probability((r.a, r.b))) for r in rows)


def test_empty_table_and_no_python_workers(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judged(docs).where(F.col("good_probability") > 0).count() == 0
    plan = quality_rules.with_measures(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
