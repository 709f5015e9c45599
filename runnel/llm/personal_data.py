"""Personal data in whole texts: validated patterns, and looser candidates chosen by boosted trees."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import materialize
from runnel.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 20_000  # documents whose candidates the trees learn from
PRECISION = 0.9  # least share of validated spans among the candidates at or above a kind's threshold
SUPPORT = 20  # fewest candidates at or above a threshold
STEPS = 50  # thresholds tried
BLOCK = 512  # spans that are put together at a time, so that a text with very many takes no quadratic time
CONTEXT = 20  # characters before and after a candidate that its features describe

# Validated kinds.  Possessive quantifiers and the look-behinds change no match: they keep very long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Looser shapes of the same kinds: obfuscated, with other separators or without a country code.
GENERATORS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++\s?+(?:@|[\[(]at[\])])\s?+[\w-]++(?:\s?+(?:\.|[\[(]dot[\])])\s?+[\w-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9]{4}+(?:[\x20./_-]?+[0-9]{2,6}+){2,5}",
    "phone": r"(?<![0-9])\(?+[0-9]{3}+\)?+[\x20./-]{0,2}+[0-9]{3}+[\x20./-]?+[0-9]{3,4}+(?![0-9])",
}

FEATURES = ("n_digits", "size", "n_marks", "n_kinds", "touches_before", "touches_after", "letters_before", "letters_after", "kind")


class Selector(NamedTuple):
    """Fitted trees as one expression over a candidate's features, and each kind's least score."""

    trees: list[tuple[float, str]]
    thresholds: dict[str, float]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements."""
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(items) > 0, cut).otherwise(F.array())


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column], context: bool = False) -> Column:
    """Every leftmost match that ``keep`` accepts with its place: ``value``, ``start`` and ``end`` in code points.

    The pieces between the matches give the starts, so no text is copied.  With
    ``context``, ``before`` and ``after`` are the ends of the pieces beside it.
    """
    fields = "value:string,start:int,end:int" + (",before:string,after:string" if context else "")
    none = F.array().cast(f"array<struct<{fields}>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        beside = [F.right(pair["gap"], F.lit(CONTEXT)).alias("before"), F.left(pair["next"], F.lit(CONTEXT)).alias("after")]
        span = F.struct(pair["value"].alias("value"), start.alias("start"), end.alias("end"), *(beside if context else []))
        kept = F.when(keep(pair["value"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return _with(inner, lambda found: F.struct(found["at"].alias("at"), F.concat(done["spans"], found["spans"]).alias("spans")))

    def place(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        following = [F.slice(gaps, F.lit(2), F.size(gaps)).alias("next")] if context else []
        pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value"), *following), lambda pair: pair["value"].isNotNull())
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return _with(pairs, lambda pairs: F.aggregate(_blocks(pairs), start, add_block, lambda done: done["spans"]))

    return _with(F.split(text, pattern, -1), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts twice, less 9 if above 9."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def validated_spans(text: Column) -> dict[str, Column]:
    """The validated spans of each kind; texts that lack a kind's characters skip its pattern."""
    can_hold = {"email": text.contains("@"), "phone": text.contains("+")}
    spans = {}
    for kind, pattern in PATTERNS.items():
        found = _matches(text, pattern, lambda value, kind=kind: _valid(kind, value))
        spans[kind] = F.when(can_hold.get(kind, text.rlike("[0-9]")), found).otherwise(F.array())
    return spans


def _candidates(text: Column, kind: str, validated: Column) -> Column:
    """Looser spans of one kind with their format and context features, and whether each overlaps a validated one."""
    likely = text.rlike(r"@|[\[(]at[\])]") if kind == "email" else text.rlike("[0-9]{3}|[0-9][.,:][0-9]")
    count = lambda x, unwanted: F.length(F.regexp_replace(x, unwanted, "")).cast("double")
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def describe(span: Column, near: Column) -> Column:
        value = span["value"]
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            count(value, "[^0-9]").alias("n_digits"),
            F.length(value).cast("double").alias("size"),
            count(value, r"[\w\s]").alias("n_marks"),
            F.size(F.array_distinct(F.split(_digits(value), ""))).cast("double").alias("n_kinds"),
            span["before"].rlike(r"[\w.-]$").cast("double").alias("touches_before"),
            span["after"].rlike(r"^[\w-]").cast("double").alias("touches_after"),
            count(span["before"], r"[^\p{L}]").alias("letters_before"),
            count(span["after"], r"[^\p{L}]").alias("letters_after"),
            F.lit(float(KINDS.index(kind))).alias("kind"),
            F.exists(near, lambda v: meet(v, span)).alias("validated"),
        )

    def describe_block(block: Column) -> Column:
        whole = F.struct(F.get(block, F.lit(0))["start"].alias("start"), F.element_at(block, -1)["end"].alias("end"))
        near = F.filter(validated, lambda v: meet(v, whole))
        return _with(near, lambda near: F.transform(block, lambda span: describe(span, near)))

    found = _matches(text, GENERATORS[kind], lambda value: F.lit(True), context=True)
    return F.when(likely, F.flatten(F.transform(_with(found, _blocks), describe_block))).otherwise(F.array())


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Each document's validated spans by kind, and the candidates of all kinds, from one pass over the texts."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns(validated_spans(F.col("text")))
    candidates = F.concat(*(_candidates(F.col("text"), kind, F.col(kind)) for kind in KINDS))
    return docs.select("doc_id", *KINDS, candidates.alias("candidates"))


def _tree_sql(lines: list[str]) -> str:
    """One printed decision tree as nested SQL conditions over the feature names."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return line.split(":")[1].strip() + "D"
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_sql(lines)
    lines.pop(0)  # the matching Else
    return f"IF(c.{FEATURES[int(feature)]} <= {bound}D, {low}, {_tree_sql(lines)})"


def _score_sql(trees: list[tuple[float, str]]) -> str:
    return "1 / (1 + exp(-2 * (" + " + ".join(f"{weight}D * {tree}" for weight, tree in trees) + ")))"


def learn_selector(spans: DataFrame) -> Selector:
    """Trees that tell validated spans from other candidates, without seeing the validation, from ``candidate_spans``.

    The trees learn from the candidates of ``SAMPLE`` documents, those whose ids
    have the smallest hashes.  One candidate in five is kept from them.  On those
    of all documents, a kind's threshold is the lowest score from which on at
    least ``PRECISION`` of at least ``SUPPORT`` candidates are validated.  A kind without such a
    score adds nothing, as does a sample without both outcomes.
    """
    chosen = spans.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = lambda part: part.select("doc_id", F.explode("candidates").alias("c"))
    kept = F.pmod(F.xxhash64("doc_id", "c.start"), F.lit(5)) == 0
    sample = rows(spans.join(F.broadcast(chosen.distinct()), "doc_id")).where(~kept)
    sample = materialize(sample.select(*(f"c.{name}" for name in FEATURES), F.col("c.validated").cast("double").alias("label")))
    if sample.select("label").distinct().count() < 2:
        return Selector([], {})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(vectors.select("features", "label"))
    trees = [(w, _tree_sql(t.toDebugString.strip().split("\n")[1:])) for w, t in zip(model.treeWeights, model.trees)]

    step = F.floor(F.expr(_score_sql(trees)) * STEPS)
    counts = rows(spans).where(kept).groupBy("c.kind", step.alias("step")).agg(F.count_if("c.validated").alias("good"), F.count("*").alias("n"))
    thresholds = {}
    table = sorted(counts.collect(), key=lambda r: -r.step)  # at most STEPS + 1 rows a kind
    for i, kind in enumerate(KINDS):
        good = n = 0
        for row in (r for r in table if r.kind == i):
            good, n = good + row.good, n + row.n
            if n >= SUPPORT and good >= PRECISION * n:
                thresholds[kind] = row.step / STEPS
    return Selector(trees, thresholds)


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def select_spans(rows: DataFrame, selector: Selector) -> DataFrame:
    """``doc_id``, the validated spans by kind, and ``added``: the further spans of ``candidate_spans`` that the trees select.

    Spans are ``start`` and ``end`` in code points, end exclusive.
    """
    if selector.thresholds:
        least = "CASE " + " ".join(
            f"WHEN c.kind = {KINDS.index(kind)} THEN {score}D" for kind, score in selector.thresholds.items()
        )
        chosen = f"filter(candidates, c -> NOT c.validated AND {_score_sql(selector.trees)} >= {least} END)"
    else:
        chosen = "filter(candidates, c -> false)"
    added = F.transform(F.expr(chosen), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return rows.select("doc_id", *KINDS, added.alias("added"))


def find_personal_data(docs: DataFrame, selector: Selector) -> DataFrame:
    """The personal data of each document; see ``select_spans``.

    A pass over the rows without a shuffle.  Null and empty texts have no
    spans; rows that repeat a document are answered each; other columns are ignored.
    """
    return select_spans(candidate_spans(docs), selector)


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """``text`` with ``mark`` in place of each span; spans may overlap, also across kinds, and then share one."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(done["rest"], F.lit(1), span["start"] - done["at"])
        new = F.when(span["start"] >= done["at"], F.concat(done["out"], F.array(gap, F.lit(mark)))).otherwise(done["out"])
        beyond = F.greatest(span["end"] - done["at"], F.lit(0))
        rest = F.substring(done["rest"], beyond + 1, F.length(done["rest"]))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), rest.alias("rest"), new.alias("out"))

    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(places, start, cut, lambda done: F.concat(F.array_join(done["out"], ""), done["rest"]))


def redacted_texts(docs: DataFrame, selector: Selector) -> DataFrame:
    """``doc_id`` and ``text`` without the personal data of ``find_personal_data``; null stays null."""
    whole = docs.select(F.struct("doc_id", F.col("text").alias("original")).alias("doc_id"), "text")
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    spans = F.concat(*(F.transform(name, place) for name in (*KINDS, "added")))
    return find_personal_data(whole, selector).select("doc_id.doc_id", redact(F.col("doc_id.original"), spans).alias("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` digests the validated spans, written ``kind:start:end`` and
    joined by commas; ``spans`` lists all spans that way, the added ones too.
    ``n_added`` counts those.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = materialize(candidate_spans(docs))
    found = select_spans(spans, learn_selector(spans))
    base = F.concat(*(_named(F.col(kind), kind) for kind in KINDS))
    every = []
    for i, kind in enumerate(KINDS):
        places = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        more = F.filter("added", lambda s: s["kind"] == i)
        every.append(_named(F.array_sort(F.concat(places(F.col(kind)), places(more))), kind))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*every), ",").alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
