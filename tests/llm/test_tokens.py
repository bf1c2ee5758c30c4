import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratum.llm import encoding, packing, token_store
from stratum.llm.encoding import encoder
from stratum.llm.tables import run_folder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
# Made-up texts with white space and control characters in odd places.
ODD = ["", None, " ", "a", "a  b\n\n c\t d  ", "　x  y", "e ́x!\x1c? a", "don't'S    z", "<|endoftext|> a",
       "A A a", "same text", "same text", "word " * 3000, "\n first", "last\n"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, text):
    tokenizer = Tokenizer.from_file(_path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "made up") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (3, "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_remembered_words_give_the_tokenizers_ids(name):
    words = encoder(_path(name))
    for text in ODD * 2:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == _ids(name, text)


def test_pieces_fill_sequences_and_rebuild_every_document(docs):
    rows = packing.pack(docs, _path(WORDS), end_id=2, length=64).collect()
    filled = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(filled) == list(range(len(filled)))
    for sequence, pieces in filled.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or sequence == max(filled)
    for doc_id, text in enumerate(ODD):
        if doc_id != 3:
            own = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start))
            assert np.frombuffer(own, "<u4").tolist() == _ids(WORDS, text) + [2]
    assert sum(r.doc_id == 3 for r in rows) >= 2 and any(r.doc_id is None for r in rows)


def test_store_returns_every_document_in_order(spark, docs):
    folder = run_folder(spark, "test-tokens")
    token_store.write_store(docs, folder, _path(BYTES), end_id=0)
    rows = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(ODD))]
    start = 0
    for r in rows:
        assert r.start == start
        text = "no id" if r.doc_id is None else ODD[r.doc_id]
        ids = _ids(BYTES, text) + [0]
        assert zlib.crc32(r.ids) == zlib.crc32(np.asarray(ids, "<u4").tobytes())
        start += len(ids)


def test_one_document_is_read_through_the_index(spark, docs):
    folder = run_folder(spark, "test-tokens")
    token_store.write_store(docs, folder, _path(BYTES), end_id=0)
    row, = token_store.read_store(spark, folder).where(F.col("doc_id") == 4).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == _ids(BYTES, ODD[4]) + [0]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none, _path(WORDS), end_id=2).count() == 0
    folder = run_folder(spark, "test-tokens")
    token_store.write_store(none, folder, _path(BYTES), end_id=0)
    assert token_store.read_store(spark, folder).count() == 0


def test_remembered_words_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 100_000)
    words = encoding.WordEncoder(_path(BYTES))
    for i in range(60):
        text = " ".join(f"made{i}up{k}" for k in range(50)) + " " + "漢" * (i * 5)
        assert np.frombuffer(words.encode(text), "<u4").tolist() == _ids(BYTES, text)
        assert words.memory_bytes < 130_000 and all(len(w) <= encoding.WORD_CHARS for w in words.memory)


def test_new_words_reach_the_tokenizer_together(monkeypatch):
    words, sent = encoding.WordEncoder(_path(BYTES)), []
    encoded = words._encoded
    monkeypatch.setattr(words, "_encoded", lambda texts: sent.extend(texts) or encoded(texts))
    text = " ".join(f"made{k}up" + "\n" * (k % 7 == 0) + "!" for k in range(500))
    assert np.frombuffer(words.encode(text), "<u4").tolist() == _ids(BYTES, text)
    assert len(sent) == 2  # the first word and all others


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_words_with_punctuation_take_the_ids_of_their_parts(name):
    words, sent = encoding.WordEncoder(_path(name)), []
    made_up = ["glorp", "Fl\u00e9rb", "snarfle"]
    words.encode("x " + " ".join(made_up))
    words.encode("x a, a. a?!")
    encoded = words._encoded
    words._encoded = lambda texts: sent.extend(texts) or encoded(texts)
    text = "x " + " ".join(w + end for w in made_up for end in (",", ".", "?!"))
    assert np.frombuffer(words.encode(text), "<u4").tolist() == _ids(name, text)
    assert sent == ["x"]


def test_new_words_of_letters_are_encoded_together():
    words, sent = encoding.WordEncoder(_path(WORDS)), []
    encoded = words._encoded
    words._encoded = lambda texts: sent.extend(texts) or encoded(texts)
    text = " ".join("glorp" + a + b for a in "abcdefgh" for b in "stuvwxyz")
    assert np.frombuffer(words.encode(text), "<u4").tolist() == _ids(WORDS, text)
    assert len(sent) == 2  # the first word and all others
