"""Operators over whole documents, against plain Python on small made-up rows."""
import hashlib
import random
from collections import Counter

import pytest

from stratum.llm import decontamination, quality, repeated_passages, simhash, sketches, toxicity

SCHEMA = "doc_id long, text string, anchor string, fingerprint int, ids string, hash string"


def _frame(spark, texts):
    rows = [(i, t, "clash", 1, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _prose(seed, words=60):
    return " ".join(random.Random(seed).choices([a + b for a in "bdfglmnprst" for b in ("an", "or", "ist", "ule")], k=words))


@pytest.fixture(scope="module")
def odd(spark):
    docs = _frame(spark, [None, "", " ", "one", _prose(1), _prose(1), "same " * 5000, "\U0001f600 é\u0000"])
    return docs.union(spark.createDataFrame([(None, "no id", None, None, None, None)] * 2, SCHEMA)).union(docs.limit(3))


# --- near-duplicates ---

def _components(prints):
    ids = {i: i for i in range(len(prints))}
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    ids[i] = ids[j] = min(ids[i], ids[j])
    return ids


@pytest.mark.parametrize("paired", [64, 1])
def test_groups_equal_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_FINGERPRINTS", paired)
    rng, prints = random.Random(5), []
    for _ in range(12):
        value = rng.getrandbits(63)
        for _ in range(4):
            prints.append(value)
            value ^= sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 3)))
            value &= (1 << 63) - 1
    stored = spark.createDataFrame([(i, i, p) for i, p in enumerate(prints)], "doc_id long, key long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(stored).collect()}
    assert found == _components(prints)


def test_fingerprint_is_a_majority_of_shingle_hashes():
    import xxhash
    text = "The cat SAT on\tthe mat the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint("") == simhash.fingerprint(None) == 0


def test_one_of_each_group_stays(odd):
    kept = simhash.keep_one(odd).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 3, 4, 6, 7]
    assert sum(r.doc_id is None for r in kept) == 1


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(1, _prose(1)), (1, _prose(2)), (0, _prose(1)), (3, _prose(3)), (3, _prose(4)), (3, _prose(4))]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(0, _prose(1)), (1, _prose(2)), (3, _prose(3)), (3, _prose(4))])


# --- repeated passages ---

@pytest.mark.parametrize("crowded", [1 << 21, 0])
def test_repeats_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED_BYTES", crowded)
    length, shared = 40, _prose(9, 30)
    texts = [_prose(1), _prose(1)[:150] + _prose(2), _prose(3) + shared, shared[10:] + _prose(4), shared + " x " + shared,
             "a" * 100, "ab" * 30, "short", None, "", _prose(5)]
    counts = Counter(d[i:i + length] for t in texts for d in [(t or "").encode()] for i in range(len(d) - length + 1))
    found = {r.doc_id: r.cut for r in repeated_passages.without_repeats(_frame(spark, texts), length).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        covered = {i + k for i in range(len(data) - length + 1) if counts[data[i:i + length]] > 1 for k in range(length)}
        assert bytes(found[doc_id].kept) == bytes(b for i, b in enumerate(data) if i not in covered)
        assert {i for s in found[doc_id].removed for i in range(s.begin, s.end)} == covered


def test_repeated_rows_repeat_each_other(odd):
    rows = repeated_passages.without_repeats(odd).collect()
    assert len(rows) == odd.count()
    assert all(not r.cut.removed for r in rows if len(r.text or "") < 200)


def test_only_anchors_with_a_lone_segment_are_sorted(spark, monkeypatch):
    sort, given = repeated_passages._sorted_repeats, []
    monkeypatch.setattr(repeated_passages, "_sorted_repeats", lambda cut, length: given.append(cut) or sort(cut, length))
    texts = [_prose(1), _prose(1), _prose(2)]
    found = {r.doc_id: [tuple(s) for s in r.cut.removed] for r in repeated_passages.without_repeats(_frame(spark, texts), 40).collect()}
    assert found == {0: [(0, len(texts[0]))], 1: [(0, len(texts[0]))], 2: []}
    assert given[0].count() == 0


# --- sketches ---

def test_sketch_estimates_containment(spark):
    long, other = _prose(1, 4000), _prose(2, 1000)
    docs = spark.createDataFrame([(long, " ".join(long.split()[:1000])), (long, other), (None, ""), ("a b", "a b")], "a string, b string")
    both = sketches.with_sketch(sketches.with_sketch(docs, "a", "x"), "b", "y")
    near = [r[0] for r in both.select(sketches.containment("x", "y")).collect()]
    assert near[0] > 0.95 and near[1] < 0.1 and near[2:] == [1.0, 1.0]


# --- classifiers ---

def test_quality_of_unseen_documents(spark, odd):
    texts = [_prose(i) + ". " if i % 2 else "### " + " | ".join(_prose(i).split()) for i in range(120)]
    docs = _frame(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score(docs, labels).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 120))
    assert quality.score(odd, labels.limit(0)).where("score = 0.5").count() == odd.count()


def test_toxicity_chain_on_unseen_documents(spark, odd):
    # "blorp" stands for an insult; with "###" beside it the text also belongs to the second category.
    texts = [_prose(i) + (" blorp!" if i % 3 == 0 else "") + (" ###" * 30 if i % 6 == 0 else "") for i in range(240)]
    docs, names = _frame(spark, texts), ["rude", "rude_junk"]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 6 == 0)) for i in range(150)], "doc_id long, rude int, rude_junk int")
    chain = toxicity.fit(docs, labels, names)
    rows = [r for r in toxicity.score(docs, chain, names).collect() if r.doc_id >= 150]
    assert sum((r.rude > 0.5) == (r.doc_id % 3 == 0) for r in rows) > 85
    assert sum((r.rude_junk > 0.5) == (r.doc_id % 6 == 0) for r in rows) > 80
    assert toxicity.score(odd, chain, names).count() == odd.count()
    assert toxicity.fit(docs, labels.limit(0), names).markers == {}


# --- benchmark items ---

def test_items_are_found_with_other_numbers_and_names(spark, odd):
    item = "A train leaves Paris at 9 and drives 120 km to Lyon before the driver rests for 3 hours in the shade"
    other = item.replace("Paris", "Rome").replace("120", "77,5").replace("Lyon", "Milan")
    mixed = item.replace("A train leaves Paris", "a train leaves Lyon")  # one name now stands for both
    benchmark = spark.createDataFrame([(1, item), (2, "what is the capital of this country"), (3, None), (4, "")], "item_id long, text string")
    docs = _frame(spark, [_prose(1) + " " + item + " " + _prose(2), _prose(3) + ". " + other, _prose(4), mixed + _prose(5)])
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect()}
    assert {(0, 1), (1, 1)} <= found <= {(0, 1), (1, 1), (3, 1)}
    assert decontamination.clean_documents(odd, benchmark).count() == odd.count()
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == 0


def _contained(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.coverage for r in decontamination.contained_items(_frame(spark, texts), benchmark).collect()}


def test_items_are_found_with_added_and_missing_words(spark):
    words = _prose(6, 30).split()
    added = " ".join(words[:10] + ["xx"] + words[10:20] + ["yy"] + words[20:])
    missing = " ".join(words[:15] + words[16:])
    trip = "a boat leaves Paris at noon and the crew has to count all the boxes before they reach the shore"
    apart = " ".join(words[:10]) + _prose(7, 300) + " ".join(words[20:])
    found = _contained(spark, [" ".join(words), trip], [added, missing, trip.replace("Paris", "New York"), apart])
    assert set(found) == {(0, 0), (1, 0), (2, 1)}
    assert found[0, 0] == 15 / 25


def test_copies_with_other_values_are_told_apart(spark):
    item = "if Anna has 3 red apples and Otto takes 2 of them how many apples does Anna have when Otto leaves"
    other = item.replace("Anna", "Maria").replace("Otto", "Hugo").replace("3", "8")
    assert _contained(spark, [item], [other + " " + item, item + ". " + other]) == {(0, 0): 1, (1, 0): 1}


@pytest.mark.parametrize("item, gap", [
    ("请问在下面列出的城市当中哪一个是这个国家的首都", ""),
    ("ما هي عاصمة هذا البلد الكبير في شمال القارة", " "),
    ("इस बड़े देश की राजधानी का नाम क्या है और वह कहाँ है", " "),
    ("เมืองหลวงของประเทศนี้ชื่ออะไร", ""),
])
def test_items_in_scripts_without_case(spark, item, gap):
    inside = item[:4] + gap + item + gap + item[:4]
    assert _contained(spark, [item], [inside, _prose(1), item[:5]]) == {(0, 0): 1}


def test_items_are_found_in_lower_and_upper_case(spark):
    item = "Why did Queen Victoria visit the old iPhone shop of Dublin before Prince Albert came home"
    assert _contained(spark, [item], [item.lower(), item.upper(), _prose(1)]) == {(0, 0): 1, (1, 0): 1}


def test_items_of_numbers_and_names(spark):
    # Made-up people.
    people = "Anna Berg, Otto Lind, Maria Falk, Hugo Dahl, Clara Holm and Erik Strand"
    others = "Anna Berg, Otto Lind, Maria Falk, Jonas Ek, Sara Moe and Nils Bo"
    sums = "Add up the numbers in this list of prices: 4 8 15 16 23 42 77 81 90 12 11"
    texts = ["what is 48 * 17 + 3? " + _prose(1), "What is 12 * 13 + 4?", "present: " + people + ". " + _prose(2), others.replace("Maria", "Ida"),
             sums.replace("4 8", "5 9")]
    assert set(_contained(spark, ["What is 48 * 17 + 3?", people, sums], texts)) == {(0, 0), (2, 1), (4, 2)}


def test_empty_tables(spark):
    none = _frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert quality.score(none, labels).count() == 0
    assert sketches.with_sketch(none, "text", "s").count() == 0


def test_digest_of_untouched_text(spark):
    row, = repeated_passages.without_repeats(_frame(spark, ["é one"])).collect()
    assert hashlib.sha256(row.cut.kept).digest() == hashlib.sha256("é one".encode()).digest()


def test_names_in_a_list_do_not_hide_a_false_alarm(spark):
    item = "Present at the annual meeting were Ada Lund, Bo Berg, Cai Dahl, Dan Holm, Eva Krog and Finn Moe."
    other = "Present at the annual meeting were Ida Moe and some guests."
    docs = spark.createDataFrame([(1, f"The minutes say: {item} They left early."), (2, other)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect()] == [(1, 7)]


def test_short_texts_are_found_within_long_ones(spark):
    rows = []
    for i in range(200):
        words = [f"w{i}x{k}" for k in range(300)]
        rows.append((" ".join(words[40:48]), " ".join(words)))
    docs = sketches.with_sketch(sketches.with_sketch(spark.createDataFrame(rows, "short string, long string"), "short", "a"), "long", "b")
    found = [r[0] for r in docs.select(sketches.containment("a", "b")).collect()]
    assert sum(x == 0 for x in found) < 30 and max(found) == 1
