"""Exact token counts at every prefix of a text.

A byte-pair encoding of a prefix ends in exactly one token, and cutting that
token off leaves the encoding of a shorter prefix. So the count at a position is
the count before its last token plus one: a dynamic programme over positions.
With the counts stored, questions such as "how much of this document fits into
1,024 tokens?" need no further encoding.
"""

from __future__ import annotations

import functools
import itertools
import json
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.words import WordRecords, byte_characters, space_units
from crmlens.session import ship_code

# How byte-level byte-pair tokenizers cut text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _followed(known: bytes, more: bytes) -> bytes:
    """The counts of two stretches that share no token, as counts of both in a row."""
    before = int.from_bytes(known[-4:], "little")
    return known + array("I", [before + n for n in array("I", more)]).tobytes()


class PrefixCounter:
    """Prefix token counts under the byte-level byte-pair tokenizer stored at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self._vocab = set(spec["model"]["vocab"])
        self._rank = {pair: k for k, pair in enumerate(merges)}
        self._parts = {a + b: (a, b, k) for k, (a, b) in enumerate(merges)}
        self._longest = max(map(len, self._vocab))
        self._bytes = byte_characters()
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", ())]
        self._special = regex.compile("|".join(special)) if special else None
        self._words = regex.compile(WORD_PATTERN)
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[tuple[str, str], bool] = {}
        self._first = WordRecords(self._unit)
        self._led = WordRecords(self._unit_led)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stood at one edge of ``token`` while it was merged, and the merge that took it up."""
        known = self._edges[side].get(token)
        if known is None:
            known, at, taken = [], token, float("inf")
            while True:
                known.append((at, taken))
                if at not in self._parts:
                    break
                taken = self._parts[at][2]
                at = self._parts[at][side]
            self._edges[side][token] = known
        return known

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` can stand side by side in an encoding.

        They can't if a merge across their border would have come before one of
        the merges that built them. Equal merges run from left to right.
        """
        fits = not any(
            (rank := self._rank.get((a, b))) is not None and rank < a_taken and rank <= b_taken
            for a, a_taken in self._edge(left, 1)
            for b, b_taken in self._edge(right, 0)
        )
        if len(self._fits) > 500_000:
            self._fits.clear()
        self._fits[left, right] = fits
        return fits

    def _word_counts(self, word: str) -> list[int]:
        """Token count after each character of one word, by the dynamic programme."""
        data = word.encode("utf-8", "surrogatepass")
        text = "".join(map(self._bytes.__getitem__, data))
        last, count, vocab, fits = [""], [0], self._vocab, self._fits
        for end in range(1, len(text) + 1):
            for start in range(end - self._longest if end > self._longest else 0, end):
                token = text[start:end]
                if token in vocab:
                    if start:
                        pair = last[start], token
                        known = fits.get(pair)
                        if not (self._adjacent(*pair) if known is None else known):
                            continue
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        if len(data) == len(word):
            return count[1:]
        return [count[e] for e in itertools.accumulate(len(c.encode("utf-8", "surrogatepass")) for c in word)]

    def _plain(self, text: str) -> list[int]:
        """Counts after each character of a text without special strings."""
        out: list[int] = []
        before, blank = 0, ""
        for word in self._words.findall(text):
            if word in _CONTRACTIONS:
                # Until its last letter is there, the quote stands alone.
                counts = [1, *(1 + n for n in self._word_counts(word[1:])[:-1]), self._word_counts(word)[-1]]
            else:
                counts = self._word_counts(word)
            out += [before + n for n in counts]
            if blank and word[0].isspace():
                # Up to here the white space was one run; the next character splits it.
                out[-len(counts)] = before - self._word_counts(blank)[-1] + self._word_counts(blank + word[0])[-1]
            before += counts[-1]
            blank = word if word.isspace() else ""
        return out

    def _unit_led(self, word: str) -> bytes:
        if word.isalpha():
            return np.array(self._word_counts(" " + word), "<u4").tobytes()
        # Marks after a word, and a single line break before a letter, are words of their own.
        letters = word.rstrip(punctuation)
        if letters.isalpha():
            return _followed(self._led[letters], self._first[word[len(letters) :]])
        line, _, following = word.partition("\n")
        if following[:1].isalpha() and line.rstrip(punctuation).isalpha():
            return _followed(_followed(self._led[line], self._first["\n"]), self._first[following])
        return self._unit(" " + word)

    def _unit(self, text: str) -> bytes:
        letters = text.rstrip(punctuation)
        if letters != text and letters.isalpha():
            return _followed(self._first[letters], self._first[text[len(letters) :]])
        out: list[int] = []
        before = at = 0
        for found in self._special.finditer(text) if self._special else ():
            ahead = text[at : found.start()]
            inside = self._plain(text[at : found.end()])[:-1]
            total = before + (self._plain(ahead)[-1] if ahead else 0) + 1
            out += [before + n for n in inside] + [total]
            before, at = total, found.end()
        out += [before + n for n in self._plain(text[at:])]
        return np.array(out, "<u4").tobytes()

    def counts(self, text: str | None) -> np.ndarray:
        """``n[i]``: the number of tokens of the first ``i + 1`` characters."""
        if not text:
            return np.zeros(0, np.int64)
        units = space_units(text)
        table = np.frombuffer(self._first[units[0]] + self._led.join(units[1:]), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        sizes[1:] += 1
        if not sizes[0]:
            sizes = sizes[1:]
        totals = table[np.cumsum(sizes) - 1]
        return table + np.repeat(np.cumsum(totals) - totals, sizes)


@functools.lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per file and Python worker, so that its cache outlives a task."""
    return PrefixCounter(path)


def token_budgets(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, size in bytes, token count, and the longest prefix within ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level byte-pair tokenizer file, readable
    on every executor. Returns ``(id, n_bytes, n_tokens, over_limit, fitting_chars)``, one row per
    input row: repeated rows are repeated, null and empty texts have no bytes and no tokens, and
    other columns play no part.
    """
    ship_code(docs.sparkSession)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            totals, fitting = [], []
            for text in batch.column(2):
                table = counter.counts(text.as_py())
                totals.append(int(table[-1]) if table.size else 0)
                within = np.flatnonzero(table <= limit)
                fitting.append(int(within[-1]) + 1 if within.size else 0)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())],
                ["id", "n_bytes", "n_tokens", "fitting_chars"],
            )

    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, "id long, n_bytes long, n_tokens long, fitting_chars long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars"
    )
