"""Token ids of whole texts, with a memory of words already encoded.

Byte-pair tokenizers cut a text in front of white space that follows a visible
character and never merge across that cut. The ids of a text are therefore the
joined ids of its words, each taken with the space or line break in front of
it. Words repeat, so every Python worker remembers the ids of the words it has
met and sends only new ones to the tokenizer, joined to one text whose ids are
parted again where a token begins with white space or is marked as the end of a
word. Where the tokenizer also cuts between letters and punctuation, a new word
with punctuation behind it takes the ids of both parts. Texts with runs of
spaces go to the tokenizer whole, because there the cut depends on the
neighbouring words. So do texts that spell one of its special tokens, which
becomes that token's id.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterable

import numpy as np

# What one worker remembers at most, in two halves. When the newer half is full,
# it replaces the older one; words found there move to the newer half. Texts with
# words that are too long to be worth remembering go to the tokenizer whole.
MEMORY_BYTES = 100_000_000
WORD_CHARS = 100
_ENTRY_BYTES = 200  # of a remembered word, beside its characters and ids

_PUNCTUATION = frozenset(string.punctuation)
_LETTERS = "\n?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"  # letters that stay single ones in every normal form and case
_plain = re.compile(_LETTERS).fullmatch
_punctuated = re.compile(f"({_LETTERS})([!-/:-@\\[-`{{-~]{{1,3}})").fullmatch
_SPACES = set(" \n\u0120\u010a\u2581")  # as such, and as vocabularies write them

_encoders: dict[str, "WordEncoder"] = {}


def _stand_alone(words: Iterable[str]) -> bool:
    """Whether no word is empty or ends with white space."""
    ends = "".join([word[-1:] or " " for word in words])
    return ends.split() == [ends]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids of tokens that begin with white space
        self.opens[[i for token, i in vocabulary.items() if token[:1] in _SPACES]] = True
        self.keeps_spaces = len(self._begins(self._encoded([" a\na a"])[0])) == 3  # some tokenizers drop them
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(len(self.opens), bool)  # ids of tokens that end a word
        self.closes[[i for token, i in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.marks_ends = bool(self.closes.any())
        self.tails: dict[str, bytes | None] = {}  # ids of punctuation behind letters, none where it isn't cut off
        self.memory: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.memory_bytes = 0  # of the newer half

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def _begins(self, ids: bytes) -> list[int]:
        return (np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4).tolist()

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, given with the white space in front of it."""
        joined = "".join(words)
        if self.keeps_spaces and not any(name in joined for name in self.special):
            data = self._encoded([joined])[0]
            begins = self._begins(data)
            if len(begins) == len(words) and begins[0] == 0:
                return [data[a:b] for a, b in zip(begins, [*begins[1:], len(data)])]
        return self._encoded(words)

    def _encoded_letters(self, words: list[str]) -> list[bytes]:
        """The same for words of letters only, by a tokenizer that marks the ends of words."""
        data = self._encoded([" ".join(words)])[0]
        ends = ((np.flatnonzero(self.closes[np.frombuffer(data, "<u4")]) + 1) * 4).tolist()
        if len(ends) != len(words):
            return self._encoded(words)
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _tail(self, tail: str) -> bytes | None:
        """The ids of punctuation that follows letters, if the tokenizer always cuts between them."""
        if tail not in self.tails:
            cutter = self.tokenizer.pre_tokenizer
            cut = cutter is not None and any(begin == 2 for _, (begin, _) in cutter.pre_tokenize_str("ab" + tail))
            word, letters, alone = self._encoded([" ab" + tail, " ab", tail])
            self.tails[tail] = alone if cut and word == letters + alone else None
        return self.tails[tail]

    def _learn(self, new: Iterable[str]) -> None:
        found, parted, unknown = {}, [], set()
        for word in new:
            if word in self.older:
                found[word] = self.older[word]
            elif word[-1] in _PUNCTUATION and (parts := _punctuated(word)) and (tail := self._tail(parts[2])) is not None:
                letters = parts[1]
                ids = self.memory.get(letters) or self.older.get(letters)
                if ids is None:
                    unknown.add(letters)
                    parted.append((word, letters, tail))
                else:
                    found[word] = ids + tail
            else:
                unknown.add(word)
        if self.marks_ends:
            plain = [*filter(_plain, unknown)]
            if plain:
                found.update(zip(plain, self._encoded_letters(plain)))
                unknown.difference_update(plain)
        if unknown:
            words = list(unknown)
            found.update(zip(words, self._encoded_words([w if w[0] == "\n" else " " + w for w in words])))
        for word, letters, tail in parted:
            found[word] = found[letters] + tail
        self.memory_bytes += _ENTRY_BYTES * len(found) + 4 * sum(map(len, found)) + sum(map(len, found.values()))
        self.memory.update(found)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text as bytes; none for a null or empty text."""
        if not text:
            return b""
        if any(name in text for name in self.special):
            return self._encoded([text])[0]
        first, *words = text.replace("\n", " \n").split(" ")
        if not _stand_alone([first]):
            return self._encoded([text])[0]
        found = [*map(self.memory.get, words)]
        if None in found:
            new = {word for word, ids in zip(words, found) if ids is None}
            if not _stand_alone(new) or max(map(len, new)) > WORD_CHARS:
                return self._encoded([text])[0]
            self._learn(new)
            found = [self.memory[word] if ids is None else ids for word, ids in zip(words, found)]
            if self.memory_bytes > MEMORY_BYTES // 2:
                self.older, self.memory, self.memory_bytes = self.memory, {}, 0
        return self._encoded([first])[0] + b"".join(found)


def encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder of one tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
