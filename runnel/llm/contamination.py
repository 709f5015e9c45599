"""Benchmark questions found in documents, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.bitset import hashed_bits, held
from runnel.llm.shingles import range_hashes, scramble
from runnel.session import materialize
from runnel.sources.tables import read_table

WIDTH = 5  # words in a template window
SHARE = 0.75  # least share of an item's windows, and of its slots' values, that a document must hold
SHORT = (3, 4)  # words of items that are found word for word anywhere; still shorter ones only where they are the whole text
LITERALS = 2  # fewest literal words of a window: placeholders alone say nothing

# Units of measure and money that follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres g kg lb lbs oz gram grams "
    "pound pounds ounce ounces ton tons tonne tonnes ml l liter liters litre litres gallon gallons s min h second seconds "
    "minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents usd eur gbp "
    "percent degrees kmh mph"
).split()

_DIGIT, _UPPER, _STOP, _POINT = (np.isin(np.arange(256), list(c)) for c in (b"0123456789", bytes(range(65, 91)), b".!?\n:", b".,"))
_WORD = _DIGIT | _UPPER | (np.arange(256) >= 128) | np.isin(np.arange(256), list(range(97, 123)))
_LOWER = np.where(_UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_LETTERS = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
_ENDS = np.append(np.flatnonzero(_LETTERS == 32), len(_LETTERS))
_UNIT_HASHES = np.sort(range_hashes(_LETTERS, np.append(0, _ENDS[:-1] + 1), _ENDS))


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``text`` as hashes with placeholders, and the slot values they replace (0: a literal word).

    Words are runs of letters and digits, lower-cased.  A number becomes 1, a
    unit after a number 2, and a name 3: a capitalised word that neither starts
    a sentence nor is all capitals.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    digit, inside = _DIGIT[data], _WORD[data]
    if digit.any():
        inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]  # 3.5 and 1,000 are one number
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = range_hashes(_LOWER[data], starts, ends)
    number = digit[starts]
    unit = np.append(False, number[:-1])
    unit[unit] = np.isin(words[unit], _UNIT_HASHES)
    stops = np.searchsorted(np.flatnonzero(_STOP[data]), starts)
    opens = np.append(True, np.diff(stops) > 0)
    second = data[np.minimum(starts + 1, len(data) - 1)]
    name = _UPPER[data[starts]] & ~_UPPER[second] & (ends - starts > 1) & ~opens
    kind = np.select([number, unit, name], [1, 2, 3], 0).astype(np.uint64)
    return np.where(kind > 0, kind, words), np.where(kind > 0, words | np.uint64(1), np.uint64(0))


def _hashed(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes = scramble(hashes * np.uint64(3) + words[i : i + len(hashes)])
    return hashes


def template_windows(text: str | None, short: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the slot values and the first word's number of every run of ``WIDTH`` words.

    Runs with fewer than ``LITERALS`` literal words are left out.  A shorter text
    is one run of its plain words, without slots, and ``short`` adds such runs of
    other lengths in a longer one.
    """
    words, values = template(text)
    plain = np.where(values > 0, values, words)
    hashes, slots, places = [], [], []
    if len(words) >= WIDTH:
        runs = np.lib.stride_tricks.sliding_window_view(values, WIDTH)
        telling = (runs == 0).sum(axis=1) >= LITERALS
        hashes, slots, places = [_hashed(words, WIDTH)[telling]], [runs[telling]], [np.flatnonzero(telling)]
    for width in {*short, len(words)} if 0 < len(words) < WIDTH else short:
        if width <= len(words):
            found = _hashed(plain, width)
            hashes.append(found)
            slots.append(np.zeros((len(found), WIDTH), np.uint64))
            places.append(np.arange(len(found)))
    if not hashes:
        return np.zeros(0, np.int64), np.zeros((0, WIDTH), np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes).view(np.int64), np.concatenate(slots).view(np.int64), np.concatenate(places)


def _windows(
    key: str, bits: np.ndarray | None, short: Sequence[int] = ()
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Template windows of every text; with ``bits``, only those that may be in that set."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, waiting = [], 0
            for id_, text in zip(batch[key], batch.text):
                hashes, slots, places = template_windows(text, short)
                if bits is not None:
                    known = held(bits, hashes)
                    hashes, slots, places = hashes[known], slots[known], places[known]
                if len(hashes):
                    found.append((np.full(len(hashes), id_), hashes, slots, places))
                    waiting += len(hashes)
                if waiting > 50_000:
                    yield _table(key, found)
                    found, waiting = [], 0
            if found:
                yield _table(key, found)

    return windows


def _table(key: str, found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    ids, hashes, slots, places = zip(*found)
    columns = {key: np.concatenate(ids), "window": np.concatenate(hashes), "slots": [s for part in slots for s in part]}
    return pd.DataFrame(columns | {"place": np.concatenate(places)})


def _short_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lengths in words of those texts whose length is in ``SHORT``."""
    for batch in batches:
        sizes = {len(template(text)[0]) for text in batch.text} & set(SHORT)
        yield pd.DataFrame({"size": sorted(sizes)}, dtype="int64")


def _steady(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` under which each value in ``asked`` stands for one value in ``slots``, in at least ``SHARE`` of the places."""
    slots = rows.select(*keys, F.explode(F.arrays_zip("asked", "slots")).alias("slot"))
    values = slots.groupBy(*keys, "slot.asked", "slot.slots").agg(F.count("*").alias("n"))
    values = values.withColumn("n", F.when(F.col("asked") != 0, F.col("n")).otherwise(0))
    each = values.groupBy(*keys, "asked").agg(F.max("n").alias("best"), F.sum("n").alias("n"))
    return each.groupBy(*keys).agg(F.sum("best").alias("best"), F.sum("n").alias("n")).where(F.col("best") >= SHARE * F.col("n")).select(*keys)


def _aligned(pairs: DataFrame, asked: DataFrame, holding: DataFrame) -> DataFrame:
    """The ``pairs`` of document and item in which one stretch of the document holds the item with steady values.

    Windows belong to one stretch if they are shifted alike against the item.
    Names of more or fewer words move what follows, so shifts are also taken
    together in ranges of 4, 16, ... words up to the item's length, each
    laid out twice, half a range apart.
    """
    keys = ["doc_id", "item_id", "stretch"]
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("size"))
    wanted = pairs.join(asked.withColumnsRenamed({"slots": "asked", "place": "at"}), "item_id").join(sizes, "item_id")
    shift = F.col("place") - F.col("at")
    scales = F.sequence(F.lit(0), F.floor(F.log2("size") / 2).cast("int"))
    ranges = lambda scale: F.transform(
        F.array(F.lit(0), F.lit(0.5)),
        lambda half: F.struct(scale.alias("scale"), half.alias("half"), F.floor(shift / F.pow(F.lit(4.0), scale) + half).alias("at")),
    )
    rows = wanted.join(holding, ["doc_id", "window"]).withColumn("stretch", F.explode(F.flatten(F.transform(scales, ranges))))
    # Few words of the document may fit many places of an item that repeats itself, so both sides are counted.
    held = F.least(F.size(F.collect_set("at")), F.size(F.collect_set("place")))
    whole = rows.groupBy(*keys).agg(held.alias("held"), F.first("size").alias("size")).where(F.col("held") >= SHARE * F.col("size"))
    return _steady(rows.join(whole.select(*keys), keys, "left_semi"), keys).select("doc_id", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``share``, ``changed``.

    Both texts are split into template windows, in which placeholders stand
    for numbers, names and units.  A document contains an item if it holds at
    least three quarters of the item's distinct windows, and also one of these:

    - three quarters of them with the item's own values;
    - each value in the item's slots replaced by one other value throughout the
      document, in at least three quarters of the places;
    - the same within one stretch of the document that holds three quarters of
      the item, whatever values the item's frame has elsewhere.

    ``changed`` tells whether a window is held with other values only.

    Items of three or four words have no placeholders and are found word for
    word; items of one or two words only in documents that are nothing else.
    Null and wordless texts contain nothing and are contained nowhere.  Repeated
    rows of a document or an item count as one text.  Other columns are ignored.
    """
    kind = "{} long, window long, slots array<long>, place long"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    asked = materialize(items.mapInPandas(_windows("item_id", None), kind.format("item_id")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bits = hashed_bits(asked, F.col("window"))
    sizes = items.mapInPandas(_short_sizes, "size long").distinct().collect()
    holding = materialize(texts.mapInPandas(_windows("doc_id", bits, [row.size for row in sizes]), kind.format("doc_id")))

    # One row per window and slot values on either side, however often a text repeats it.
    valued = asked.select("item_id", "window", F.col("slots").alias("asked")).distinct()
    both = holding.drop("place").distinct().join(valued, "window")
    wanted = valued.groupBy("item_id").agg(F.countDistinct("window").alias("wanted"), F.count("*").alias("valued"))
    found = both.groupBy("doc_id", "item_id").agg(F.countDistinct("window").alias("found")).join(wanted, "item_id")
    found = materialize(found.where(F.col("found") >= SHARE * F.col("wanted")))

    pair = ["doc_id", "item_id"]
    rows = materialize(both.join(found, pair, "left_semi"))
    equal = rows.groupBy(*pair, "window", "asked").agg(F.max(F.col("asked") == F.col("slots")).alias("equal"))
    equal = equal.groupBy(*pair).agg(F.count_if("equal").alias("equal"), (~F.min("equal")).alias("changed"))
    steady = _steady(rows, pair).withColumn("steady", F.lit(True))
    known = found.join(equal, pair).join(steady, pair, "left")
    known = materialize(known.withColumn("held", F.col("steady").isNotNull() | (F.col("equal") >= SHARE * F.col("valued"))))
    further = _aligned(known.where(~F.col("held")).select(*pair), asked, holding)
    return (
        known.where("held")
        .unionByName(known.where(~F.col("held")).join(further, pair, "left_semi"))
        .select(*pair, (F.col("found") / F.col("wanted")).alias("share"), "changed")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item; see ``contaminated``."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
