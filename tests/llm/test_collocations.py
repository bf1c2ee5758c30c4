import random
import re
from collections import Counter, defaultdict

import pytest

from stratum.llm import collocations


def _plain(docs, min_count, top):
    """The same result by counting every phrase of every text."""
    counts, totals, rows = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found, long = [], [p for p, n in f.items() if n >= min_count and " " in p]
        for phrase in long:
            words, a = phrase.split(" "), f[phrase]
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (f[x] + f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            if not any(p != phrase and f" {phrase} " in f" {p} " and 100 * f[p] >= 80 * a for p in long):
                found.append((-score, -a, phrase.encode(), l, r))
        rows += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


def _made_up_texts():
    draw = random.Random(5)
    common = ["the", "The", "of", "a", "in", "é", "ha", "new", "york", "　", "x\x1cy"]
    for i in range(300):
        words = draw.choices(common, k=draw.randrange(0, 60)) + [f"rare{i}"] + draw.choices(common, weights=range(1, 12), k=20)
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "!\r"]) for w in words)
        yield text, draw.choice(["en", "en", "de", None])
    yield from [("once more unto the breach dear friends once again", "en")] * 40
    yield from [(None, "en"), ("", None), ("ha " * 5000, "en"), (" ,,; ", "fr")]


@pytest.mark.parametrize("flush", [collocations._FLUSH, 1000])
def test_result_equals_plain_counts(spark, monkeypatch, flush):
    monkeypatch.setattr(collocations, "_FLUSH", flush)
    monkeypatch.setattr(collocations, "_CHUNK", flush // 10)
    texts = list(_made_up_texts())
    docs = spark.createDataFrame([(*t, "x") for t in texts], "text string, lang string, phrase string").repartition(5)
    found = collocations.collocations(docs, min_count=20, top=50).collect()
    assert sorted(tuple(r)[:8] for r in found) == _plain(texts, 20, 50)


def test_rare_phrases_in_full_slots_do_no_harm(spark):
    texts = list(_made_up_texts())[:150]
    found = collocations.collocations(spark.createDataFrame(texts, "text string, lang string"), min_count=20, top=50, slots=64).collect()
    assert sorted(tuple(r)[:8] for r in found) == _plain(texts, 20, 50)


def test_fixed_expressions_are_paths(spark):
    texts = [("once more unto the breach dear friends",)] * 30 + [("round and round and round and round",)] * 30
    docs = spark.createDataFrame(texts, "text string").selectExpr("text", "cast(null as string) lang")
    found = {r.phrase: (r.path, r.path_place) for r in collocations.collocations(docs).collect()}
    assert found["unto the breach dear"] == ("once more unto the", 2)
    assert found["the breach dear friends"] == ("once more unto the", 3)
    assert found["and round and round"] == (None, None)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
