"""Web archives and page languages on small made-up pages."""

import time

import pytest

from stratum.llm import language
from stratum.llm.archive_audit import audit
from stratum.llm.language import page_languages

RECORDS = "archive string, offset long, record_id long, content string"


def test_audit_finds_exactly_the_differences(spark):
    rows = [(f"a{i % 3}", i * 40_000, i, f"content {i}") for i in range(200)] + [(None, None, None, None), ("a0", 5, 900, None)]
    changed = [(a, o, i, "other" if i == 77 else c) for a, o, i, c in rows if i != 150] + [("a1", 7, 901, "new")]
    found = {(r.record_id, r.finding) for r in audit(spark.createDataFrame(rows, RECORDS), spark.createDataFrame(changed, RECORDS)).collect()}
    assert found == {(77, "changed"), (150, "missing"), (901, "extra")}


def test_replicas_that_agree_or_are_empty(spark):
    records = spark.createDataFrame([("a", i, i, "x") for i in range(5)] * 2, RECORDS)
    assert audit(records, records).count() == 0
    assert audit(records.limit(0), records.limit(0)).count() == 0
    assert {r.finding for r in audit(records, records.limit(0)).collect()} == {"missing"}


def test_evidence_beside_the_text_decides_short_pages(spark):
    docs = spark.createDataFrame([("der hund und die katze sind nicht im haus " * 9, "de"), ("the dog and the cat are not in the house " * 9, "en"),
                                  (None, "en"), ("x", None)], "text string, lang string")
    german, english = "der hund und die katze sind im haus " * 5, "the dog and the cat are in the house " * 5
    pages = [(i, f"https://www.haus.de/{i}", f"<html lang='de'><p>{german}</p>") for i in range(9)]
    pages += [(20 + i, f"https://house.com/{i}", f"<html lang=en><p>{english}</p>") for i in range(9)]
    pages += [(50, "https://www.haus.de/x", "<html lang='de'>ok"), (51, "https://house.com/x", "ok"), (None, None, None), (52, "no address", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in page_languages(frame, docs).collect()}
    assert len(rows) == len(pages)
    assert all(r.language == ("de" if i < 20 or i == 50 else "en") for i, r in rows.items() if i is not None and i != 52)
    assert all(0 < r.probability <= 1 for r in rows.values())
    assert page_languages(frame, docs.limit(0)).where("language is null").count() == len(pages)
    assert page_languages(frame.limit(0), docs).count() == 0


@pytest.mark.parametrize("broken", ["<", "<!--", "<script>", "<html ", "<style ", "</script ", "<!-- <script> -->"])
def test_broken_markup_is_read_in_linear_time(broken):
    page, begin = broken * (1_000_000 // len(broken)), time.process_time()
    language.visible_text(page)
    language.declared_language(page)
    assert time.process_time() - begin < 3


def test_visible_text_and_declared_language():
    page = "<!DOCTYPE html><HTML class=a LANG='pt-BR'><style>b {}</style>Ol&aacute;<!-- a > b --> mundo<script>x < y</SCRIPT > 1 < 2"
    assert language.visible_text(page).split() == ["Ol&aacute;", "mundo", "1", "<", "2"]
    assert language.declared_language(page) == "pt"
    assert language.declared_language("<html><p lang=de>") is None
    assert language.visible_text("a<!-- b > c").split() == ["a", "c"]
