"""Per-word caches, the way text work is kept fast inside tasks.

Natural text repeats its words, so whatever is worked out for a word (its token
ids, its model weights) is packed into bytes once and looked up afterwards. A
document's records are then one ``bytes.join``, ready for numpy.
"""

from __future__ import annotations

import functools
import gc
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words kept per cache; past it the cache starts afresh, which bounds a worker's memory.
CACHE_WORDS = 1_200_000
# Longer words are rare and large, so they are worked out each time.
CACHE_WORD_CHARS = 64
# Texts whose words are looked up together, in bytes. More share more words and take more memory.
GROUP_BYTES = 1 << 24

_SPACE_RUN = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_BEFORE_MARKS = rf"(?s)^.*[^{re.escape(punctuation)}]"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordRecords(dict):
    """``word -> bytes``, filled on demand by ``make``."""

    def __init__(self, make: Callable[[str], bytes], limit: int = CACHE_WORDS):
        super().__init__()
        self._make = make
        self._limit = limit

    def __missing__(self, word: str) -> bytes:
        record = self._make(word)
        if len(word) <= CACHE_WORD_CHARS:
            if len(self) >= self._limit:
                self.clear()
            self[word] = record
        return record

    def join(self, words: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))


def space_units(text: str) -> list[str]:
    """``text`` cut at every single space between two other characters.

    Byte-pair tokenizers start a new word at such a space, so the units can be
    encoded apart (all but the first with their leading space). Longer runs of
    white space stay inside a unit.
    """
    return _LONE_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")


class CachedEncoder:
    """Token ids of whole texts, exactly as the tokenizer's own library gives them.

    The library encodes each distinct unit once. Special strings inside a text
    are treated as the library treats them by default, and none are added.
    """

    def __init__(self, path: str, words: int = CACHE_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._folds_case = self._encode("Ab") == self._encode("ab")
        self._bytes = byte_characters()
        # Plain words can go straight to the byte-pair model, if that gives what the library gives.
        self._lead = next((x for x in (self._bytes[32], "") if all(map(self._agrees, ("tion", "été", "Straße"), (x,) * 3))), None)
        self._bare = all(self._merge(w, "") == self._encode(w) for w in ("tion", "été", "Straße"))
        # White space that leaves no ids only parts words, so they can be encoded without it.
        self._spaceless = self._bare and self._lead == "" and not any(map(self._encode, " \t\n\v\f\r"))
        self._first = WordRecords(self._encode_first, words)
        self._led = WordRecords(self._encode_led, words)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge(self, word: str, lead: str) -> bytes:
        word = word.lower() if self._folds_case else word
        shown = word if word.isascii() else "".join(map(self._bytes.__getitem__, word.encode()))
        return array("I", [t.id for t in self._model.tokenize(lead + shown)]).tobytes()

    def _agrees(self, word: str, lead: str) -> bool:
        return self._merge(word, lead) == self._encode(" " + word)

    def _encode_first(self, word: str) -> bytes:
        if not self._bare:
            return self._encode(word)
        if word.isalpha():
            return self._merge(word, "") if word.isascii() or max(word) < "\u0100" else self._encode(word)
        letters = word.rstrip(punctuation)
        if letters.lower().isalpha():
            return self._first[letters] + self._first[word[len(letters) :]]
        return self._encode(word)

    def _encode_led(self, word: str) -> bytes:
        if word.isalpha():
            plain = self._lead is not None and (word.isascii() or max(word) < "\u0100")
            return self._merge(word, self._lead) if plain else self._encode(" " + word)
        # "word." is the word's ids and the mark's: letters and marks never share a token.
        letters = word.rstrip(punctuation)
        if letters.lower().isalpha():
            return self._led[letters] + self._first[word[len(letters) :]]
        # Nor does a single line break before a letter share one with what is around it.
        line, _, following = word.partition("\n")
        if self._bare and following[:1].isalpha() and line.rstrip(punctuation).isalpha():
            return self._led[line] + self._first["\n"] + self._first[following]
        return self._encode(" " + word)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        units = space_units(text)
        return self._first[units[0]] + self._led.join(units[1:])

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for each text. Where white space only parts words, each distinct word is looked up once."""
        if not self._spaceless:
            yield from (self.encode(text.as_py()) for text in texts)
            return
        group = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)) // GROUP_BYTES
        for start, end in pairwise([*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(texts)]):
            yield from self._encode_group(texts.slice(start, end - start))

    def _encode_group(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        # The marks behind a plain word are encoded apart, so that it is the same word with and without them.
        letters = pc.ascii_rtrim(coded.dictionary, characters=punctuation)
        plain = pc.utf8_is_alpha(letters)
        marks = pc.if_else(plain, pc.replace_substring_regex(coded.dictionary, _BEFORE_MARKS, ""), "")
        letters = pc.if_else(plain, pc.ascii_lower(letters) if self._folds_case else letters, coded.dictionary)
        nothing = pa.scalar(b"", pa.large_binary())
        records = pc.binary_join_element_wise(self._records(letters), self._records(marks), nothing)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, records.take(coded.indices)), nothing).to_pylist()

    def _records(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        found = [self._first[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        return pa.array(found, pa.large_binary()).take(coded.indices)


@functools.lru_cache(maxsize=2)
def cached_encoder(path: str, words: int = CACHE_WORDS) -> CachedEncoder:
    """One encoder per file and Python worker, so that its cache outlives a task. It keeps up to ``words`` words of each kind."""
    return CachedEncoder(path, words)


def drop_encoders() -> None:
    """Give back the memory of all encoders that this worker keeps."""
    if cached_encoder.cache_info().currsize:
        cached_encoder.cache_clear()
        gc.collect()  # an encoder and its caches refer to each other
