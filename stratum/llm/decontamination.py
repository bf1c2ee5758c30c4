"""Benchmark items that documents contain, also with other numbers or names.

Texts become templates: numbers, units after a number and names turn into typed
placeholders, other words are lower-cased, punctuation goes. A name is a
capitalised word that the benchmark never writes in lower case; documents may
write it so. Words of scripts without case are words like others, and scripts
without spaces are taken by the character. Windows of template words that a
document shares with an item show where it may lie.

There the two are laid side by side at every shift that occurs nearby, so that
added or missing words part a copy without hiding it. Every value in the item
must stand for one value in the document, as it does when a question was merely
given other numbers; windows that break this don't count. Windows made mostly of
placeholders say little as templates and match only with their own values. A
document contains an item if one such place has enough of the item's windows, or
enough of those that match as templates, if these cover half of its words.

Items shorter than a window are one window of their own length. The benchmark is
the stated query set: it is searched for in blocks of bounded size, which travel
to the tasks; documents stay where they are. Null and empty texts on either side
match nothing; repeated rows and ids are reported once; null ids are kept.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import row_key
from stratum.llm.workers import tidy

WINDOW_WORDS = 6
COVERAGE = 0.5
TEMPLATE_WORDS = 0.5  # share of an item's words that its template windows must cover to decide alone
BLOCK_CHARS = 20_000_000  # benchmark text searched for at a time

# Units that a placeholder stands for when they follow a number.
UNITS = ("km", "m", "cm", "mm", "mi", "ft", "kg", "g", "mg", "lb", "oz", "l", "ml", "h", "min", "s", "ms",
         "kmh", "mph", "percent", "dollars", "euros", "pounds", "hours", "minutes", "seconds", "days", "weeks",
         "months", "years", "metres", "meters", "kilometres", "kilometers", "miles", "grams", "kilograms", "litres",
         "liters")
# Vowel signs and accents that are characters of their own belong to the letter before.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: written without spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_TOKEN = re.compile(rf"\d+(?:[.,]\d+)*|[^\W\d_{_UNSPACED}]+(?:[{_MARKS}]+[^\W\d_{_UNSPACED}]*)*|[^\W\d_][{_MARKS}]*")
_NUMBER, _UNIT, _NAME = 1, 2, 3  # codes of the placeholders; 0 is a word the benchmark lacks
_FIRST_WORD = 4


def _multipliers(size: int) -> np.ndarray:
    return np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(size)], np.uint64)


def _runs(same: np.ndarray, size: int) -> np.ndarray:
    """For every window, whether all of its words are true."""
    total = np.concatenate([[0], np.cumsum(same)])
    return total[size:] - total[:-size] == size


def _inside(windows: np.ndarray, size: int) -> np.ndarray:
    """For every word, whether it lies in one of the given windows."""
    return np.convolve(windows, np.ones(size, int)) > 0


@dataclass
class Item:
    """A benchmark item: its words, their template codes and which windows match as templates."""

    item_id: int | None
    words: list[str]
    codes: np.ndarray
    size: int
    loose: np.ndarray
    keys: np.ndarray | None = None  # places of the windows in the index

    def __post_init__(self) -> None:
        # An item made mostly of names or numbers isn't known by the few other words it has.
        covered = _inside(self.loose, self.size).mean()
        self.deciding = self.loose if covered >= TEMPLATE_WORDS else np.zeros_like(self.loose)

    def share(self, found: np.ndarray) -> float:
        """Share of the windows that are found, or of those that match as templates if that is more."""
        return float(max(found.mean(), found[self.deciding].mean() if self.deciding.any() else 0))

    def agreeing(self, words: list[str], codes: np.ndarray, shift: int, values: dict[str, str]) -> np.ndarray:
        """The windows that a document has at one shift, under the slot values known so far; adds new ones."""
        first, last = max(0, -shift), min(len(self.codes), len(codes) - shift)
        same = np.zeros(len(self.codes), bool)
        same[first:last] = self.codes[first:last] == codes[first + shift:last + shift]
        literal = same.copy()
        for i in np.flatnonzero(same & (self.codes < _FIRST_WORD)).tolist():
            literal[i] = self.words[i] == words[i + shift].lower()

        def found() -> np.ndarray:
            return _runs(same, self.size) & self.loose | _runs(same & literal, self.size)

        def slots() -> list[tuple[int, tuple[str, str]]]:
            used = _inside(found(), self.size) & (self.codes < _FIRST_WORD)
            return [(i, (self.words[i], words[i + shift].lower())) for i in np.flatnonzero(used).tolist()]

        met, chosen = slots(), dict(values)
        for (mine, other), _ in Counter(pair for _, pair in met).most_common():
            chosen.setdefault(mine, other)
        same[[i for i, (mine, other) in met if chosen[mine] != other]] = False
        values.update(pair for _, pair in slots())
        return found()

    def most_together(self, words: list[str], codes: np.ndarray, votes: np.ndarray, reachable: float) -> float:
        """Largest share found in one place; ``votes`` has the shared windows of each shift from -len(item) on."""
        length, best = len(self.codes), 0.0
        waiting = votes > 0
        for anchor in np.argsort(-votes, kind="stable")[:np.count_nonzero(waiting)].tolist():
            if best >= reachable:
                break
            if waiting[anchor]:
                start = max(0, anchor - length + 1)
                near = start + np.flatnonzero(votes[start:anchor + length])
                near = near[np.lexsort((near, -votes[near], near != anchor))]
                values: dict[str, str] = {}
                covered = np.zeros(len(self.loose), bool)
                for place in near.tolist():
                    found = self.agreeing(words, codes, place - length, values)
                    covered |= found
                    if place == anchor or np.count_nonzero(found) >= votes[place]:
                        waiting[place] = False  # all it has is counted here
                best = max(best, self.share(covered))
        return best


class Block:
    """Items that are searched for together, with an index of their windows."""

    def __init__(self, texts: list[tuple[int | None, str]]):
        split = [(item_id, words) for item_id, text in texts if (words := _TOKEN.findall(text))]
        written = {w for _, words in split for w in words if not w[0].isdecimal()}
        plain = sorted({w.lower() for w in written if not w[0].isupper()})
        self.codes = {w.lower(): _NAME for w in written} | {w: i + _FIRST_WORD for i, w in enumerate(plain)}
        every = sorted({w.lower() for _, words in split for w in words})
        self.values = {w: i + _FIRST_WORD + len(plain) for i, w in enumerate(every)}
        self.items, hashes = [], [np.zeros(0, np.int64)]
        for item_id, words in split:
            codes, size = self.template(words), min(WINDOW_WORDS, len(words))
            _, loose, values = self.windows(words, codes, size)
            self.items.append(Item(item_id, [w.lower() for w in words], codes, size, loose))
            hashes.append(values)
        self.sizes = sorted({item.size for item in self.items})
        self.hashes, keys = np.unique(np.concatenate(hashes), return_inverse=True)
        ends = np.cumsum([len(h) for h in hashes])
        for item, start, end in zip(self.items, ends, ends[1:]):
            item.keys = keys[start:end]
        self.owners = np.repeat(np.arange(len(self.items)), np.diff(ends))[np.argsort(keys, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=len(self.hashes)))])

    def template(self, words: list[str]) -> np.ndarray:
        """Template codes of the words of a text."""
        known = self.codes.get

        def other(word: str) -> int:
            if word[0].isdecimal():
                return _NUMBER
            return known(word.lower(), _NAME if word[0].isupper() else 0)

        codes = np.array([known(w) or other(w) for w in words], np.int64)
        for i in (np.flatnonzero(codes[:-1] == _NUMBER) + 1).tolist():
            if words[i].lower() in UNITS:
                codes[i] = _UNIT
        return codes

    def windows(self, words: list[str], codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all windows: whether all words are known, whether half of them are no slots at least, and the hash.

        Windows with more slots are hashed with the values in them.
        """
        count = max(0, len(codes) - size + 1)
        mixed, slots, known = np.full(count, size, np.uint64), np.zeros(count, int), np.ones(count, bool)
        for k, factor in enumerate(_multipliers(size)):
            part = codes[k:k + count]
            mixed += part.astype(np.uint64) * factor
            slots += part < _FIRST_WORD
            known &= part > 0
        loose = 2 * slots <= size
        if (literal := known & ~loose).any():
            exact = codes.copy()
            for i in np.flatnonzero(_inside(literal, size) & (codes < _FIRST_WORD)).tolist():
                exact[i] = self.values.get(words[i].lower(), 0)
            at = np.flatnonzero(literal)
            parts = exact[at[:, None] + np.arange(size)]
            mixed[at] = (parts.astype(np.uint64) * _multipliers(size)).sum(axis=1, dtype=np.uint64) + np.uint64(size)
            known[at] = (parts > 0).all(axis=1)
        return known, loose, mixed.view(np.int64)

    def contained(self, text: str | None, coverage: float) -> Iterator[tuple[int | None, float]]:
        """(item_id, coverage) of the items that a text contains."""
        words = _TOKEN.findall(text or "")
        if not words or not len(self.hashes):
            return
        codes, keys, places = self.template(words), [], []
        for size in self.sizes:
            known, _, values = self.windows(words, codes, size)
            at = np.flatnonzero(known)
            key = np.minimum(np.searchsorted(self.hashes, values[at]), len(self.hashes) - 1)
            hit = self.hashes[key] == values[at]
            keys.append(key[hit])
            places.append(at[hit])
        keys, places = np.concatenate(keys), np.concatenate(places)
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        owners = np.concatenate([self.owners[self.starts[k]:self.starts[k + 1]] for k in np.unique(keys).tolist()])
        for owner, shared in zip(*(a.tolist() for a in np.unique(owners, return_counts=True))):
            item = self.items[owner]
            if shared / (np.count_nonzero(item.deciding) or len(item.loose)) < coverage:
                continue
            votes = np.zeros(len(words) + len(item.codes) + 1, np.int64)
            first, last = np.searchsorted(keys, item.keys), np.searchsorted(keys, item.keys, "right")
            for at, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
                votes[places[a:b] - at + len(item.codes)] += 1
            share = item.most_together(words, codes, votes, item.share(last > first))
            if share >= coverage:
                yield item.item_id, share


def contained_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) for every benchmark item (item_id, text) that a document contains."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = chars // BLOCK_CHARS + 1, None
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = texts.mapInArrow(tidy(_search(Block([tuple(r) for r in rows]), coverage)), "doc_id long, item_id long, coverage double")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def _search(block: Block, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, *item) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                     for item in block.contained(text.as_py(), coverage)]
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                             ["doc_id", "item_id", "coverage"])
    return run


def clean_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that contain no benchmark item; rows that lack an id or share one are judged each by itself."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    leaking = contained_items(keyed, benchmark, coverage).select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", row_key()).join(leaking, "__key", "left_anti").select(docs.columns)
