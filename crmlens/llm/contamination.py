"""Benchmark questions found in documents, also with other numbers, names or units.

Texts become templates: a number, a name or a unit turns into a placeholder of
its kind, every other word is lowered. Windows of a template are hashed and joined
to those of the benchmark. Where they meet, document and question are laid side
by side, and the placeholders are checked: a question with new values replaces each
old value by one new value throughout, while a chance likeness mixes them up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.session import fresh_dir

WINDOW = 8
# Equal words count from several places of a document together only in stretches of this many, as single ones meet by chance.
STRETCH = 4
# More windows than this are joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 1_000_000
# Items of fewer words, such as a name, stand in any text and are no sign of the benchmark.
LEAST_WORDS = 3

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons ml l "
    "liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
    "months year years cent cents dollar dollars euro euros percent degrees meter meters metre metres kilometers kilometres"
).split()

# A word, or a number with its separators.
_WORD = r"(\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}]+)"
# A capitalised word amid a sentence: it follows a lower-case word or a number, and perhaps a comma.
_NAMED = r"(?<=[\p{Ll}\p{N}],? )(\p{Lu}\p{Ll}+)"
# Marks a name in the text until the text is cut into words. Itself a letter that no text needs.
_MARK = "˿"
_UNIT = rf"(?i)(?<=\p{{N}}) ?({'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])"
_UNIT_MARK = "˾"


def _words(text: Column) -> Column:
    """The words of a text, names and units marked at their start."""
    marked = F.regexp_replace(F.regexp_replace(text, _NAMED, f"{_MARK}$1"), _UNIT, f" {_UNIT_MARK}$1")
    return F.regexp_extract_all(marked, F.lit(rf"([{_MARK}{_UNIT_MARK}]?{_WORD})"), F.lit(1))


def _template(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    kind = F.when(first == _MARK, NAME).when(first == _UNIT_MARK, UNIT).when(first.between("0", "9"), NUMBER)
    return kind.otherwise(F.lower(word))


def _plain(word: Column) -> Column:
    return F.lower(F.translate(word, _MARK + _UNIT_MARK, ""))


def _is_value(word: Column) -> Column:
    """Whether a word is a number, a name or a unit."""
    return _template(word).isin(NUMBER, NAME, UNIT)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _in_stretch(pairs: Column, at: Column) -> Column:
    """Whether ``at`` lies in a run of ``STRETCH`` equal pairs."""
    runs = (range(first, first + STRETCH) for first in range(1 - STRETCH, 1))
    return reduce(or_, (reduce(and_, (F.coalesce(F.get(pairs, at + k)["equal"], F.lit(False)) for k in run)) for run in runs))


def _held(literal: Column, kept: Column, replaced: Column) -> Column:
    """How many words count as held: a replaced value only beside a literal word, as values alone are met by chance."""
    return literal + kept + F.least(replaced, literal)


def _windows(templates: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``at`` and ``window``, the hash of the template words from ``at`` on."""
    hashed = templates.select(*keys, F.transform("words", lambda w: F.xxhash64(_template(w))).alias("h")).where(F.size("h") >= WINDOW)
    window = F.transform(F.sequence(F.lit(1), F.size("h") - WINDOW + 1), lambda i: F.xxhash64(*(F.get("h", i + (k - 1)) for k in range(WINDOW))))
    return hashed.select(*keys, F.posexplode(window).alias("at", "window"))


def _literal_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc``, ``at`` and ``window``, the hash of as many plain words from ``at`` on as each of ``lengths`` says."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(1))
    hashed = texts.select("doc", F.transform(words, lambda w: F.xxhash64(w)).alias("h")).where(F.size("h") > 0)
    starts = F.sequence(F.lit(1), F.size("h"))
    windows = F.transform(starts, lambda i: F.array(*(F.xxhash64(F.slice("h", i, n)) for n in lengths)))
    return hashed.select("doc", F.posexplode(windows).alias("at", "windows")).select("doc", "at", F.explode("windows").alias("window"))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    share: float = 0.5,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, item, share, changed)``: the documents that hold at least ``share`` of a benchmark item's words.

    ``changed`` tells that numbers, names or units were replaced. One row per document and item, and
    none for clean documents. Items mostly made of numbers, names and units are found word for word
    only, as with new values they can't be told from chance; those shorter than a window also only
    as a whole, and those of fewer than three words not at all. Null texts and rows without an id are passed over. Repeated rows count once, and
    other columns play no part.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), _words(F.col(text_col)).alias("words"))
    size, literal = F.size("words"), F.size(F.filter("words", lambda w: ~_is_value(w)))
    items = items.where(size >= LEAST_WORDS).withColumn("fixed", (size < WINDOW) | (literal * 2 < size))
    asked = _windows(items.where(~F.col("fixed")), "item", "words")
    # Values alone would meet every table of numbers.
    asked = asked.where(F.exists(F.slice("words", F.col("at") + 1, WINDOW), lambda w: ~_is_value(w)))
    asked = asked.select("item", F.col("at").alias("item_at"), "window")
    met = _windows(texts.select("doc", _words(F.col("text")).alias("words")), "doc")

    # A question's first word can look like a name amid a text, so one of a single window is also sought by its plain words.
    plain = items.where(F.col("fixed") | (size == WINDOW))
    plain = plain.select("item", F.transform("words", lambda w: F.xxhash64(_plain(w))).alias("h"), F.least(size, F.lit(WINDOW)).alias("n"))
    lengths = sorted(r.n for r in plain.select("n").distinct().collect())
    if lengths:
        starts = F.sequence(F.lit(1), F.size("h") - F.col("n") + 1)
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice("h", i, F.col("n"))))
        asked = asked.union(plain.select("item", F.posexplode(windows).alias("item_at", "window")))
        met = met.union(_literal_windows(texts, lengths))
    if asked.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    met = met.join(asked, "window").join(items.select("item", size.alias("length")), "item")
    # Written once, as both joins below need the places; they are few beside the texts.
    path = fresh_dir(docs.sparkSession, "benchmark-places")
    places = met.select("doc", "item", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    places.write.parquet(path)
    places = docs.sparkSession.read.schema(places.schema).parquet(path)

    # Lay each item over the document where they met, and compare word by word.
    hit = texts.join(places.select("doc").distinct(), "doc", "left_semi").select("doc", _words(F.col("text")).alias("words"))
    first, length = F.greatest(F.lit(1), F.col("shift") + 1), F.col("length")
    # Only the words beside the item go on from here, not the whole text for each place.
    beside = hit.join(places, "doc").select("doc", "item", "length", "shift", F.slice("words", first, length).alias("here"))
    laid = beside.join(items.withColumnRenamed("words", "question"), "item")
    beside = F.arrays_zip("here", F.slice("question", first - F.col("shift"), length).alias("there"))

    def compared(pair: Column, k: Column) -> Column:
        here, there = _plain(pair["here"]), _plain(pair["there"])
        alike = ~F.col("fixed") & (_template(pair["here"]) == _template(pair["there"]))
        equal = F.coalesce((here == there) | alike, F.lit(False))
        named = {"place": k + first - F.col("shift"), "value": _is_value(pair["there"]), "equal": equal, "kept": here == there}
        return F.struct(here.alias("here"), there.alias("there"), *(c.alias(name) for name, c in named.items()))

    def judged(pairs: Column, same: Column) -> Column:
        kinds = [lambda p: ~p["value"], lambda p: p["value"] & p["kept"], lambda p: p["value"] & ~p["kept"]]
        values = F.filter(same, kinds[1]), F.filter(same, kinds[2])
        slots = F.array_distinct(F.transform(F.concat(*values), lambda p: F.struct(p["here"].alias("here"), p["there"].alias("there"))))
        return F.struct(
            _held(*(F.size(F.filter(same, kind)) for kind in kinds)).alias("alone"),
            _let(slots, lambda s: F.size(s) == F.size(F.array_distinct(s["there"]))).alias("consistent"),
            F.exists(same, kinds[2]).alias("changed"),
            F.filter(pairs, lambda p, k: _in_stretch(pairs, k)).alias("stretches"),
        )

    verdict = _let(F.transform(beside, compared), lambda pairs: _let(F.filter(pairs, lambda p: p["equal"]), lambda same: judged(pairs, same)))
    laid = laid.select("doc", "item", "length", verdict.alias("v")).where("v.consistent")
    laid = laid.select("doc", "item", "length", "v.alone", "v.changed", F.explode_outer("v.stretches").alias("p"))
    # An inserted word moves the rest of a passage, so stretches from several places count together, each word of the item once.
    words = laid.groupBy("doc", "item", "p.place").agg(
        F.first("length").alias("length"), F.max("alone").alias("alone"), F.max("changed").alias("changed"),
        F.max("p.value").alias("value"), F.max("p.kept").alias("kept"),
    )
    together = _held(F.count_if(~F.col("value")), F.count_if(F.col("value") & F.col("kept")), F.count_if(F.col("value") & ~F.col("kept")))
    leaks = words.groupBy("doc", "item").agg(
        (F.greatest(F.max("alone"), together) / F.first("length")).alias("share"), F.max("changed").alias("changed")
    )
    return leaks.where(F.col("share") >= share).select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "share", "changed")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows and columns stay as they were."""
    leaks = contaminated(docs, benchmark, id_col=id_col, text_col=text_col).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)
