"""Private values replaced by pseudonyms of the same format.

A value's place among all values of its format is a number below some size, and a
keyed Feistel network permutes those numbers. So a card number becomes another
valid card number and a date another date, two values never share a pseudonym,
and the same value gets the same one in every document. Whoever holds the key can
reverse it.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crmlens.session import ship_code

_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# How long each country's account numbers are.
_ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}

# Phone numbers as written inside a country: after a 0, or with an area code of three digits.
_TRUNK = (
    r"0[1-9](?:(?:[ .-]\d{2}){4}|\d[ ]\d{3}[ ]\d{2}[ ]\d{2}|\d{0,3}[ /-]\d{3,4}[ -]\d{3,4}|\d{1,3}[ /-]\d{5,8}|\d{8,9})(?!\d)"
)
_AREA = r"(?:1[ .-])?[2-9]\d{2}(?:-[2-9]\d{2}-|[.][2-9]\d{2}[.]|[ ][2-9]\d{2}[ -])\d{4}(?!\d|[.-]\d)"

_NUMBERS = re.compile(
    rf"""
      (?P<iban>(?<![^\W_])[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?(?![^\W_]))
    | (?P<address>(?<![\d.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\d]|\.\d))
    | (?P<date>(?<!\d)(?:\d{{4}}[./-]\d{{1,2}}[./-]\d{{1,2}}|\d{{1,2}}[./-]\d{{1,2}}[./-]\d{{4}})(?!\d))
    | (?P<social>(?<![\d-])\d{{3}}-\d{{2}}-\d{{4}}(?![\d-]))
    | (?P<card>(?<!\d)(?:\d{{13,19}}|\d{{4}}([ -])\d{{4}}\6\d{{4}}\6\d{{4}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!\d))
    | (?P<phone>(?<!\w)(?:\+\d{{1,3}}[ ]?)?\(\d{{3}}\)[ ]?\d{{3}}-\d{{4}}(?!\d)
        | (?<!\w)\+\d{{1,3}}(?:[ -]?\d{{2,4}}){{2,5}}(?![\d.])
        | (?<![\w+])(?<!\d[.-])(?:{_TRUNK}|{_AREA}))
    """,
    re.VERBOSE,
)
_HOST = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
# What is assigned to a password or key, up to its closing quote or the next blank.
_SECRET = re.compile(
    r"""(?ix) \b(?:password|passwd|token|secret|api[_-]?key)\b ["']? \s* (?P<sign>[:=]) \s*
    (?: (?P<quote>["']) (?P<quoted>[^\s"']{6,}) | (?P<plain>[^\s"',;]{6,}) )"""
)
_CLOSING = ".,;:!?)]}>"
# A word as texts have it: a secret after a colon looks different.
_ORDINARY = re.compile(r"[^\W\d_]?[^\W\d_A-Z]*(?:[-/'’][^\W\d_]?[^\W\d_A-Z]*)*")
_DIGIT = re.compile(r"\d")


class FeistelPermutation:
    """A keyed permutation of ``0 .. size - 1`` for any size."""

    def __init__(self, key: bytes):
        self._key = key

    def _mask(self, kind: str, turn: int, value: int, side: int) -> int:
        data = f"{kind}|{turn}|{value}".encode()
        room = side.bit_length() // 8 + 9  # so much longer than a half that no result is favoured
        out = b"".join(hashlib.blake2b(data + bytes([n]), key=self._key).digest() for n in range(-(-room // 64)))
        return int.from_bytes(out[:room], "big") % side

    def _walk(self, value: int, size: int, kind: str, turns: range) -> int:
        side = math.isqrt(size - 1) + 1
        while True:  # the square of two halves is a little larger than the format; walk on until inside it
            left, right = divmod(value, side)
            for turn in turns:
                if turns.step > 0:
                    left, right = right, (left + self._mask(kind, turn, right, side)) % side
                else:
                    left, right = (right - self._mask(kind, turn, left, side)) % side, left
            value = left * side + right
            if value < size:
                return value

    def forward(self, value: int, size: int, kind: str) -> int:
        return self._walk(value, size, f"{kind}|{size}", range(_ROUNDS)) if size > 1 else value

    def back(self, value: int, size: int, kind: str) -> int:
        return self._walk(value, size, f"{kind}|{size}", range(_ROUNDS - 1, -1, -1)) if size > 1 else value


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _refill(shape: str, characters: str) -> str:
    """``characters`` in place of the letters and digits of ``shape``."""
    following = iter(characters)
    return "".join(next(following) if c.isalnum() else c for c in shape)


def _account(text: str) -> str:
    """``text`` up to the length of its country's account numbers, as a short word or number may follow."""
    length = _ACCOUNT_LENGTHS.get(text[:2], len(text))
    ends = [m.end() for m in re.finditer(r"[^ ]", text)]
    end = ends[min(length, len(ends)) - 1]
    return text[:end] if text[end : end + 1] in ("", " ") else text


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each mail address, looked for around every ``@``."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        end = host.end() if host else at + 1
        if host:
            yield start, end
        at = text.find("@", end)


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value that is assigned to a password, token or key. Ordinary words after a colon are none."""
    for match in _SECRET.finditer(text):
        kind = "quoted" if match["quoted"] else "plain"
        value = match[kind] if kind == "quoted" else match[kind].rstrip(_CLOSING)
        if len(value) >= 6 and (kind == "quoted" or match["sign"] == "=" or not _ORDINARY.fullmatch(value)):
            yield match.start(kind), match.start(kind) + len(value)


def _look(day: date) -> tuple[bool, int]:
    """What of a date shows in how it may be written: digits of the month and the day, and whether the day could be a month."""
    return day.month > 9, (day.day > 9) + (day.day > 12)


class Pseudonymiser:
    def __init__(self, key: bytes, reverse: bool = False):
        permutation = FeistelPermutation(key)
        self._move = permutation.back if reverse else permutation.forward

    def _characters(self, text: str, kind: str) -> str:
        """Each ASCII letter and digit exchanged for another of its class, all of them as one number."""
        bases = [(ord("0"), 10) if c.isdigit() else (ord("A" if c.isupper() else "a"), 26) if c.isalpha() else None for c in text]
        bases = [b if c.isascii() else None for b, c in zip(bases, text, strict=True)]
        value, size = 0, 1
        for base, c in zip(bases, text, strict=True):
            if base:
                value, size = value * base[1] + ord(c) - base[0], size * base[1]
        value, out = self._move(value, size, kind), []
        for base, c in zip(reversed(bases), reversed(text), strict=True):
            if base:
                value, digit = divmod(value, base[1])
                c = chr(base[0] + digit)
            out.append(c)
        return "".join(reversed(out))

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = self._characters(digits[:-1], "card")
        return _refill(text, body + luhn_digit(body))

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = self._characters(plain[4:], "iban" + plain[:2])
        return _refill(text, plain[:2] + iban_check(plain[:2], account) + account)

    def address(self, text: str) -> str | None:
        # Bytes keep their number of digits: 0-9, 10-99 or 100-255.
        ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        parts = [(int(p) - ranges[len(p)][0], ranges[len(p)]) for p in text.split(".")]
        if any(not 0 <= rank < size for rank, (_, size) in parts):
            return None
        value, size = 0, 1
        for rank, (_, n) in parts:
            value, size = value * n + rank, size * n
        value, out = self._move(value, size, "address" + "".join(str(len(p)) for p in text.split("."))), []
        for _, (low, n) in reversed(parts):
            value, rank = divmod(value, n)
            out.append(str(low + rank))
        return ".".join(reversed(out))

    def date(self, text: str) -> str | None:
        a, b, c = map(int, re.split(r"\D", text))
        # Year first, else the day first; the month first only where nothing else is possible.
        places = ("ymd",) if re.match(r"\d{4}", text) else ("dmy", "mdy")
        for order in places:
            parts = dict(zip(order, (a, b, c), strict=True))
            try:
                day = date(parts["y"], parts["m"], parts["d"]).toordinal()
            except ValueError:
                continue
            if _FIRST_DAY <= day <= _LAST_DAY:
                return self._other_date(text, day, order)
        return None

    def _other_date(self, text: str, day: int, order: str) -> str:
        """The date's one pseudonym, written like ``text``. Dates that can be written alike are exchanged among themselves."""
        look = _look(date.fromordinal(day))
        while True:
            day = _FIRST_DAY + self._move(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date")
            new = date.fromordinal(day)
            if _look(new) == look:
                break
        widths = map(len, re.split(r"\D", text))
        values = {"y": new.year, "m": new.month, "d": new.day}
        return _refill(text, "".join(f"{values[x]:0{width}d}" for x, width in zip(order, widths, strict=True)))

    def social(self, text: str) -> str:
        return self._characters(text, "social")

    def phone(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 7 <= len(digits) <= 15:
            return None
        if text[0] not in "+(":
            return self._national(text)
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
        return country + self._characters(text[len(country) :], "phone")

    def _national(self, text: str) -> str:
        first, shape = ("0", _TRUNK) if text[0] == "0" else (text[:2] if text[0] == "1" else "", _AREA)
        while True:  # walk on until it reads as a number of the same kind
            text = first + self._characters(text[len(first) :], "phone")
            if re.fullmatch(shape, text):
                return text

    def mail(self, text: str) -> str:
        name, ending = text.rsplit(".", 1)
        return f"{self._characters(name, 'mail')}.{ending}"

    def text(self, text: str | None) -> tuple[str | None, list[tuple[str, int, int]]]:
        """The text with pseudonyms, and what was replaced: kind, start and end. Its length stays the same."""
        if not text or not ("@" in text or _DIGIT.search(text) or _SECRET.search(text)):
            return text, []
        found: list[tuple[int, int, str, str]] = []
        for start, end in _secrets(text):
            found.append((start, end, "secret", self._characters(text[start:end], "secret")))
        for start, end in _mails(text):
            found.append((start, end, "mail", self.mail(text[start:end])))
        match = _NUMBERS.search(text)
        while match:
            kind = match.lastgroup if match.lastgroup else "card"
            value = _account(match[0]) if kind == "iban" else match[0]
            new, end = getattr(self, kind)(value), match.start() + len(value)
            if new is not None:
                found.append((match.start(), end, kind, new))
            match = _NUMBERS.search(text, end)
        out, at, spans = [], 0, []
        for start, end, kind, new in sorted(found, key=lambda f: (f[0], -f[1])):
            if start >= at:
                out += [text[at:start], new]
                at = end
                spans.append((kind, start, end))
        return "".join([*out, text[at:]]), spans


def new_key() -> bytes:
    return secrets.token_bytes(32)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", found_col: str | None = None, reverse: bool = False) -> DataFrame:
    """``docs`` with the private values in ``text_col`` replaced, all else as it was.

    Replaced are card numbers and account numbers with valid check digits, real dates, network
    addresses, social security and phone numbers, mail addresses, and values assigned to passwords,
    tokens or keys. Texts keep their length; null and empty texts stay so. With ``found_col``, a column
    of that name lists kind, start and end of each replaced value. ``reverse`` restores the originals.
    """
    ship_code(docs.sparkSession)
    place = docs.columns.index(text_col)
    schema = StructType(list(docs.schema.fields))
    if found_col:
        schema = schema.add(found_col, StructType.fromDDL("x array<struct<kind:string,start:int,end:int>>")[0].dataType)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonymiser(key, reverse)
        for batch in batches:
            texts, found = zip(*(names.text(t.as_py()) for t in batch.column(place)), strict=True) if batch.num_rows else ((), ())
            columns, labels = list(batch.columns), list(batch.schema.names)
            columns[place] = pa.array(texts, batch.column(place).type)
            if found_col:
                columns.append(pa.array(found, span))
                labels.append(found_col)
            yield pa.RecordBatch.from_arrays(columns, labels)

    return docs.mapInArrow(replace, schema)
