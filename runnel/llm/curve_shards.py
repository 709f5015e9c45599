"""Shards of equal row counts, cut from a Hilbert curve through several metadata dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.ordered import numbered, running_totals
from runnel.session import materialize
from runnel.sources.tables import read_table

BITS = 5  # of each dimension: 32 cells of about equal row counts
DIMENSIONS = ("source", "lang", "size")
SHARDS = 16


def curve_steps(n: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve in ``n`` dimensions as a table: digit and next state for each state and corner.

    A state is the curve's entry corner and direction inside a cell; a corner
    has one bit for each dimension.
    """
    full = (1 << n) - 1
    turn = lambda x, k: ((x << k % n) | (x >> (n - k % n))) & full
    gray = lambda i: i ^ (i >> 1)
    trailing_ones = lambda i: (~i & (i + 1)).bit_length() - 1
    place = {gray(i): i for i in range(full + 1)}
    digits, states = [], []
    for entry in range(full + 1):
        for direction in range(n):
            for corner in range(full + 1):
                w = place[turn(corner ^ entry, n - (direction + 1) % n)]
                start = gray(2 * ((w - 1) // 2)) if w else 0
                step = trailing_ones(w if w % 2 else w - 1) % n if w else 0
                digits.append(w)
                states.append((entry ^ turn(start, direction + 1)) * n + (direction + step + 1) % n)
    return digits, states


def hilbert_index(cells: Column, dimensions: int, bits: int) -> Column:
    """The place on the Hilbert curve of a cell given as an array of one integer of ``bits`` bits for each dimension."""
    digits, states = (F.array(*map(F.lit, table)) for table in curve_steps(dimensions))
    size = 1 << dimensions

    def deeper(at: Column, level: Column) -> Column:
        corner = sum(F.call_function("shiftright", F.get(at["cells"], F.lit(i)), level) % 2 * (1 << i) for i in range(dimensions))
        step = (at["state"] * size + corner).cast("int")
        index = at["index"] * size + F.get(digits, step)
        return F.struct(index.alias("index"), F.get(states, step).alias("state"), at["cells"].alias("cells"))

    # The cells travel with the state, so that they are computed once a row.
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"), cells.alias("cells"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, deeper, lambda at: at["index"])


def _string_cuts(docs: DataFrame, name: str, parts: int) -> list[str]:
    """The values at which a string column, in its own order, is cut into ``parts`` of about equal row counts.

    Whole values are compared.  They are counted first, and the counts are
    added up along their order, so a frequent value is one row.
    """
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("rows"))
    # ``running_totals`` splits its input by time, so places stand for seconds.
    placed = materialize(numbered(counts, ["value"], "place").withColumn("at", F.timestamp_seconds("place")))
    upto = running_totals(placed, [], ["place"], "at", F.col("rows"), "upto", bucket=1000)
    total = placed.agg(F.sum("rows")).first()[0]
    part = lambda rows: F.floor(rows * parts / total)
    times = F.least(part(F.col("upto")), F.lit(parts - 1)) - part(F.col("upto") - F.col("rows"))
    cuts = upto.select("value", times.cast("int").alias("times")).where("times > 0").collect()  # fewer than ``parts``
    return sorted(value for value, times in cuts for _ in range(times))


def _cells(docs: DataFrame, dimensions: tuple[str, ...]) -> Column:
    """Each dimension's cell: the number of its cuts below the value.  Null is below all."""
    parts = 1 << BITS
    texts = {name for name, kind in docs.dtypes if kind == "string"}
    quantiles = [i / parts for i in range(1, parts)]
    numbers = [F.percentile_approx(F.col(d).cast("double"), quantiles).alias(d) for d in dimensions if d not in texts]
    cuts = docs.agg(*numbers).first().asDict() if numbers else {}

    def cell(name: str) -> Column:
        kind = "string" if name in texts else "double"
        ends = _string_cuts(docs, name, parts) if name in texts else cuts[name] or []
        return F.size(F.filter(F.array(*map(F.lit, ends)).cast(f"array<{kind}>"), lambda end: end < F.col(name).cast(kind)))

    return F.array(*map(cell, dimensions))


def curve_shards(
    docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS, order: tuple[str, ...] = ()
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's gapless place in it.

    Dimensions are cut at their quantiles, rows are sorted by their cell's place
    on the Hilbert curve and then ``doc_id``, and shard sizes differ by one row
    at most.  A shard thus covers a compact range of every dimension, which
    lets readers skip files by any of them.  Null values fall in the first
    cell.  With fewer rows than shards the last shards are empty.  Repeated rows
    follow each other.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.

    The slots of a shard follow the curve, or the columns ``order`` if given, which
    must then tell rows of one ``doc_id`` apart.  Rows are range-partitioned, also
    within a cell, so a hot cell is spread.  Whole rows are moved once.
    """
    cells = _cells(docs, dimensions)
    placed = docs.drop("shard", "slot").withColumn("_curve", hilbert_index(cells, len(dimensions), BITS))
    key = ["_curve", "doc_id", *order]
    ranked = numbered(placed.select(*key) if order else placed, key, "_rank")
    small, more = divmod(ranked.count(), shards)
    starts = [i * small + min(i, more) for i in range(shards)]  # the first shards hold one row more
    number = lambda reached: sum((F.when(x, 1).otherwise(0) for x in reached), F.lit(0)).cast("int")
    start_of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("shard"))
    if not order:
        sharded = ranked.drop("_curve").withColumn("shard", number(F.col("_rank") >= start for start in starts[1:]))
        return sharded.withColumn("slot", (F.col("_rank") - start_of(starts)).cast("long")).drop("_rank")

    # The shards' first rows tell where every other row belongs.
    kinds = dict(ranked.dtypes)
    firsts = ranked.where(F.col("_rank").isin(starts[1:])).select(*key).collect()  # fewer than ``shards``
    reached = [F.struct(*key) >= F.struct(*(F.lit(v).cast(kinds[k]).alias(k) for k, v in zip(key, first))) for first in firsts]
    sharded = placed.withColumn("shard", number(reached)).drop("_curve")
    slots = numbered(sharded, ["shard", *order, "doc_id"], "_rank")
    before = {row.shard: row.start for row in slots.groupBy("shard").agg(F.min("_rank").alias("start")).collect()}
    start = start_of([before.get(i, 0) for i in range(shards)])
    return slots.withColumn("slot", (F.col("_rank") - start).cast("long")).drop("_rank")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; see ``curve_shards``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum,
    both with null as the empty text.  ``law`` names what the shards keep equal.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return curve_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
