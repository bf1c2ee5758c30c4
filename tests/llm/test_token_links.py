import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratum.llm import token_links

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _made_up_texts():
    draw = random.Random(3)
    words = ["tokenizer", "Straße", "naïve", "日本語", "the", "of", "12345", "…", "\U0001f600", "antidisestablish", "\x00", "don't", "<|endoftext|>", "</s>"]
    texts = [draw.choice([" ", "  ", "\n", ""]).join(draw.choices(words, k=draw.randrange(1, 30))) for _ in range(60)]
    return texts + [None, "", " ", "a", " " * 20_000 + "b", "▁ literal mark", "same text", "same text", "the " * 3000, "é", "<0x41>"]


def _plain(texts):
    """The same numbers by comparing the byte ranges of all tokens."""
    first, second = Tokenizer.from_file(_path(BYTES)), SentencePieceProcessor(model_file=_path(PIECES))
    first.encode_special_tokens = True
    alphabet = token_links.byte_alphabet()
    rows, held = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            rows.append(None)
            continue
        ranges = []
        for side in (a, b):
            at, found = 0, []
            for i, piece in side:
                found.append((i, at, at + len(piece)))
                at += len(piece)
            ranges.append(found)
        links = [(x[0], y[0]) for x in ranges[0] for y in ranges[1] if x[1] < y[2] and y[1] < x[2]] if len(a) < 500 else _merged(*ranges)
        ends = sorted({x[2] for x in ranges[0]} & {y[2] for y in ranges[1]})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in ranges) if len(a) < 500 else "")
            begin = end
        rows.append((len(a), len(b), len(ends), links, ";".join(groups) if len(a) < 500 else None))
        held.update(set(links))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(held[x] == best[x[0]] for x in r[3]), sum(held[x] for x in r[3]),
             r[4] and hashlib.sha256(r[4].encode()).hexdigest()) for r in rows]


def _merged(a, b):
    """Links of a long text, by one walk over both token lists."""
    links, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        links.append((a[i][0], b[j][0]))
        end = min(a[i][2], b[j][2])
        i, j = i + (a[i][2] == end), j + (b[j][2] == end)
    return links


@pytest.mark.parametrize("block_links", [token_links.BLOCK_LINKS, 300])
def test_links_and_counts_equal_a_comparison_of_all_tokens(spark, monkeypatch, block_links):
    monkeypatch.setattr(token_links, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(token_links, "_TEXT_BYTES", 500)
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, documents string").repartition(3)
    documents, pairs = token_links.token_links(docs, _path(BYTES), _path(PIECES))
    found = [tuple(r)[1:] for r in documents.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").orderBy("doc_id").collect()]
    for own, plain, text in zip(found, _plain(texts), texts, strict=True):
        assert own[:6] == plain[:6] and plain[6] in (None, own[6]), text
    assert pairs.agg({"links": "sum"}).first()[0] == sum(r[3] for r in found)


def test_groups_name_the_tokens_of_both_sides(spark):
    docs = spark.createDataFrame([(1, "of the"), (None, None)], "doc_id long, text string")
    groups = {r.doc_id: r.groups for r in token_links.token_groups(docs, _path(BYTES), _path(PIECES)).collect()}
    first, second = Tokenizer.from_file(_path(BYTES)), SentencePieceProcessor(model_file=_path(PIECES))
    assert groups == {None: "", 1: ";".join(f"{a}|{b}" for a, b in zip(first.encode(" of the").ids, second.encode("of the")))}


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    documents, _ = token_links.token_links(docs, _path(BYTES), _path(PIECES))
    assert sorted((r.doc_id or 0, r.count_sum) for r in documents.collect()) == [(0, 1), (1, 4), (1, 4)]
    documents, pairs = token_links.token_links(docs.limit(0), _path(BYTES), _path(PIECES))
    assert documents.count() == pairs.count() == 0
