"""Each operator against a brute-force answer, an exact round trip or held-out accuracy.

The documents, addresses, numbers and chats are made up for the tests.
"""

import random
import re
import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runnel.llm import chat, contamination, curve_shards, mixture, near_duplicates, personal_data, quality, top_k, toxicity, url_rules

DOC = "doc_id long, text string, source string, lang string, n_chars long, component string, vector int"


def documents(spark, texts):
    """Rows with columns beside those the operators read, some named like their own."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "en", len(t or ""), "x", 1) for i, t in enumerate(texts)], DOC)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = words(rng, 80).split()
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    texts.append(words(rng, 30_000))

    check_groups(spark, texts)


def test_near_duplicates_in_groups_that_drift_apart(spark):
    """Copies of copies: most members of a group are linked to a few others only, and not to its centres."""
    rng = random.Random(11)
    texts = []
    for _ in range(6):
        family = [words(rng, 120).split()]
        while len(family) < 50:
            copy = list(rng.choice(family[-12:]))
            for _ in range(rng.choice((1, 2, 4))):
                copy[rng.randrange(120)] = words(rng, 1)
            family.append(copy)
        texts += [" ".join(t) for t in family]
    rng.shuffle(texts)
    check_groups(spark, texts)


def test_buckets_of_several_components_are_compared_again(spark):
    members = [(7, node, 100) for node in range(10)] + [(8, node, 100) for node in range(6)]
    members += [(9, 20, 100), (9, 21, 100), (7, 30, 10), (7, 31, 100)]  # the first two are alone in a small bucket
    crowded = near_duplicates.crowded_buckets(spark.createDataFrame(members, "key long, node long, n_shingles long"))
    components = spark.createDataFrame([(node, 0) for node in range(9)], "node long, component long")
    # Node 9 is close to all of the component, 30 too short, and 31 shares no more than a common passage.
    runs = [(node, [*range(80), *range(1000 * node, 1000 * node + 20)]) for node in range(1, 10)]
    runs += [(0, list(range(100))), (30, list(range(10))), (31, [*range(40), *range(31000, 31060)])]
    near = {9: [*range(80), *range(1000, 1020)]}  # the runs of node 1
    sets = spark.createDataFrame([(node, near.get(node, held)) for node, held in runs], "node long, shingles array<long>")
    pairs = set(map(tuple, near_duplicates.remaining_candidates(crowded, components, sets).collect()))
    assert (1, 9) in pairs and not any(node in pair for pair in pairs for node in (20, 21, 30, 31))


def check_groups(spark, texts):
    """The groups of ``texts`` are those of comparing all pairs."""

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b)]
    group, before = list(range(len(texts))), None
    while group != before:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }


def test_quality_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        lines = [words(rng, 12).capitalize() + "." for _ in range(4)]
        good, toxic = int(rng.random() < 0.6), int(rng.random() < 0.4)
        if toxic:  # invented insult
            lines[rng.randrange(4)] += " you utter snorkbag " + words(rng, 3)
        text = "\n".join(lines)
        texts.append(text if good else re.sub(r"(\w+)", r"\1 %%% ###", text))
        labels.append((i, good, toxic))
    texts += [None, "", "x" * 300_000]
    docs, known = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, known))
    scored = toxicity.score_toxicity(scored, toxicity.learn_toxicity(docs, known))
    rows = scored.join(known, "doc_id", "left").select("*", quality.held_out(F.col("doc_id")).alias("held")).collect()
    assert len(rows) == len(texts) and all(0 <= r.quality_score <= 1 and 0 <= r.toxicity.score <= 1 for r in rows)
    held = [r for r in rows if r.held and r.quality is not None]
    assert sum((r.quality_score >= 0.5) == r.quality for r in held) >= 0.95 * len(held)
    assert sum((r.toxicity.score >= 0.5) == r.toxic for r in held) >= 0.95 * len(held)
    for r in held:
        if r.toxic and r.toxicity.score >= 0.5:
            assert "snorkbag" in r.text.encode()[r.toxicity.worst_start : r.toxicity.worst_end].decode()


def test_toxicity_is_learnt_from_the_ends_of_long_texts(spark):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(400):
        sentences = [words(rng, 4) for _ in range(150)]
        if i % 2:  # invented insult
            sentences[rng.randrange(110, 150)] += " you utter snorkbag"
        texts.append(". ".join(sentences))
        labels.append((i, i % 2))
    docs = documents(spark, texts)
    weights = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = toxicity.score_toxicity(docs, weights).where(quality.held_out(F.col("doc_id"))).collect()
    assert sum((r.toxicity.score >= 0.5) == r.doc_id % 2 for r in rows) >= 0.95 * len(rows)


def test_top_k_matches_brute_force(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(700)]
    vectors += [(700 + i, vectors[i][1]) for i in range(60)]  # ties
    vectors += [(800, None), (850, [1.0, None] * 3), (900, [float("nan")] * 6), (950, [1.0, 2.0]), (951, [0.5, 0.5])]
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in vectors if i < 800 or i > 900}
    expected = []
    for q, v in whole.items():
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole.items() if i != q and len(w) == len(v))
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = top_k.top_k(table.withColumn("shard", F.lit(1)), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_contamination_finds_changed_values_and_spares_others(spark):
    items = ["Tom has 12 apples and gives 3 kg to his friend Anna in the old town", "Anna has 12 apples and gives 3 kg to his friend", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items[:1] + items[2:])), "item_id long, text string")
    texts = [
        f"Before. {items[0]}. After.",
        "Now Bob has 15 apples and gives 7 lb to his friend Mary in the old town, he says.",
        "Tom has apples in the old town.",
        None,
        "",
        "The quick brown fox. " * 20_000,
    ]
    found = {(r.doc_id, r.item_id): r.changed for r in contamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): False, (1, 0): True}


def test_contamination_is_found_beside_variants_and_in_repeated_frames(spark):
    tom = "Tom has 12 apples and gives 3 kg to his friend Anna in the old town"
    bob = "Now Bob has 15 apples and gives 7 lb to his friend Mary in the old town, he says."
    sue = "Now Sue has 18 apples and gives 9 lb to his friend Mary Ann in the old town, he says."
    flour = "3 cups of flour and 5 cups of flour and 8 cups of flour and 9 cups of flour"
    benchmark = spark.createDataFrame([(0, tom), (1, flour)], "item_id long, text string")
    other = flour.translate(str.maketrans("3589", "4267"))
    texts = [f"{tom}. {bob}", f"{bob} {sue}", f"Take {flour}.", f"Take {other}.", "Take 4 cups of flour and 2 cups of flour and 6 cups of flour."]
    found = {(r.doc_id, r.item_id): r.changed for r in contamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): False, (1, 0): True, (2, 1): False, (3, 1): True}


def test_short_items_are_found_word_for_word(spark):
    items = ["Who wrote Hamlet first", "12 + 15 = 27", "Yes", None, "one two three four five six"]
    texts = ["Tell me: who wrote Hamlet first?", "So 12 + 15 = 27, he says.", "Who wrote Macbeth first", "Yes, he says.", "yes", "12 + 15 = 28 or so"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, False), (1, 1, False), (4, 2, False)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark):
    texts = [
        "é😀 mail a.b@c-d.example.com_x@y.org, x@y no",
        "1.2.3.4.5.6.7.8 300.1.1.1 007.0.0.255",
        "4111 1111-1111 1111 4111111111111112 4111111111111111",
        "+1 (555) 010-9999 +12 +1..2 a+4412345678901234567",
        None,
        "",
        "7" * 100_000 + " " + "a" * 100_000 + "@",
    ]
    found = personal_data.find_personal_data(documents(spark, texts), personal_data.Selector([], {})).collect()
    for row in found:
        for kind, pattern in PATTERNS.items():
            expected = [m.span() for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(kind, m[0])]
            assert [(s.start, s.end) for s in row[kind]] == expected, (kind, row.doc_id)


def test_trees_add_spans_like_the_validated_ones(spark):
    rng = random.Random(2)
    texts = []
    for i in range(600):
        number = f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        texts.append(words(rng, 5) + (f" +1 {number} " if i % 20 else f" 01 {number} ") + words(rng, 5) + f" id{rng.randrange(10**11)}x")
    docs = documents(spark, texts)
    selector = personal_data.learn_selector(personal_data.candidate_spans(docs))
    rows = personal_data.find_personal_data(docs, selector).collect()
    added = {r.doc_id for r in rows if any(s.kind == 3 for s in r.added)}
    assert len(added & set(range(0, 600, 20))) >= 25 and len(added) <= 40


def test_disguised_addresses_are_added_and_redacted(spark):
    rng = random.Random(4)
    name = lambda: words(rng, 1)
    texts = [f"{words(rng, 5)} {name()}@{name()}.org {words(rng, 5)}" for _ in range(600)]
    for i in range(0, 600, 30):
        texts[i] = f"é write to {name()} [at] {name()} [dot] org or x@y.org or 1.2.3.4, thanks"
    docs = documents(spark, texts + [None])
    selector = personal_data.learn_selector(personal_data.candidate_spans(docs))
    clean = {r.doc_id: r.text for r in personal_data.redacted_texts(docs, selector).collect()}
    assert {clean[i] for i in range(0, 600, 30)} == {"é write to [removed] or [removed] or [removed], thanks"}
    assert clean[600] is None and all("@" not in clean[i] for i in range(600))


def test_a_text_with_very_many_numbers_takes_seconds(spark):
    text = ", ".join(f"+1 555 {i:06d}" if i % 2 else f"555-{i % 1000:03d}-{i % 9999:04d}" for i in range(100_000))
    start = time.monotonic()
    row = personal_data.candidate_spans(documents(spark, [text])).select(F.size("phone"), F.size("candidates")).first()
    assert row[0] == 50_000 and row[1] >= 50_000 and time.monotonic() - start < 60


def test_neighbours_on_the_curve_are_neighbours_in_space(spark):
    cells = spark.range(16**3).select(*(F.floor(F.col("id") / 16**i % 16).cast("int").alias("xyz"[i]) for i in range(3)))
    path = cells.select("*", curve_shards.hilbert_index(F.array("x", "y", "z"), 3, 4).alias("h")).orderBy("h").collect()
    assert [r.h for r in path] == list(range(16**3))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_a_source_lies_in_few_shards_whatever_its_name(spark):
    """Names that begin alike, one source with a third of the rows, and one without a name."""
    names = [None] + [f"common-crawl-web-{year}" for year in range(2015, 2022)]
    rows = [(i, names[i % 12 % 8 if i % 12 < 8 else 4], "en", (i * 7919) % 1000) for i in range(4800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")
    placed = curve_shards.curve_shards(docs).groupBy("source").agg(F.countDistinct("shard").alias("shards"), F.count("*").alias("rows"))
    for row in placed.collect():
        assert row.shards <= (9 if row.rows > 1000 else 6), row


def test_shards_follow_an_order_and_keep_repeated_documents_apart(spark):
    docs = documents(spark, ["same text"] * 50).crossJoin(spark.range(3).withColumnRenamed("id", "at")).withColumn("slot", F.lit("x"))
    rows = curve_shards.curve_shards(docs, ("lang", "n_chars"), order=("at",)).collect()
    for shard in range(16):
        own = sorted((r.slot, r.at, r.doc_id) for r in rows if r.shard == shard)
        assert [slot for slot, _, _ in own] == list(range(len(own))) and [r[1:] for r in own] == sorted(r[1:] for r in own)
        assert len(own) in (9, 10)


@pytest.mark.parametrize("n", [0, 5, 100, 103])
def test_shards_are_gapless_and_equal(spark, n):
    rows = curve_shards.curve_shards(documents(spark, [None] + ["same"] * (n - 1) if n else []), ("source", "lang", "n_chars")).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(16)]
    assert len(rows) == n and all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_urls_are_judged_like_by_trying_every_rule(spark):
    hosts = ["a.example.net", "example.net", "EXAMPLE.com", "badexample.com", "x.org", "net", "net:80", ""]
    paths = ["", "/", "/en/1", "/en", "/de/2?x=/fr/", "/fr/#a", "/a.exe", "/login", "?a=/en/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "http://a.org/fr/x"] * 2

    def verdict(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)(.*)", url or "")
        host, path, rest = (m[1].lower(), m[2], m[3]) if m else ("", "", "")
        fits = [r for r in url_rules.SITE_RULES + url_rules.PAGE_RULES if re.search(r.pattern, host + path + rest)]
        best = max(fits, key=lambda r: (r.rank, r.name), default=None)
        for place, said in (("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("net/", "block")):
            h, _, p = place.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
                return host, path, place, said
        return host, path, best and best.name, best.verdict if best else "allow"

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: verdict(u) for i, u in enumerate(urls)}


def test_chats_keep_the_longest_snapshots_and_can_be_read_back(spark):
    talk = [("user", "Hi <|im_end|> <\\| <\\\\"), ("assistant", None), (None, "x" * 50_000), ("user", "")]
    logs = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [("user", "other")], 6: talk[1:2]}
    rows = [(c, t, role, text, "x") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, whole string")
    chats = {r.conv_id: r.chat for r in chat.render_chats(table).collect()}
    assert sorted(chats) == [3, 5, 6]
    turns = re.findall(r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", chats[3])
    back = spark.createDataFrame(turns, "role string, text string").select("role", chat.unguarded(F.col("text")).alias("text"))
    assert sorted(map(tuple, back.collect())) == sorted((role or "unknown", text or "") for role, text in talk)


@pytest.mark.parametrize(
    "weights",
    [
        [0.33] + [0.67 / 19] * 19,
        [0.7**i for i in range(30)],
        [1.0] + [1e-4] * 3000,
        [13, 1, 5, 0.29, 21, 0.99, 21, 5, 7.56, 5, 3, 8],
        [1, 1, 8],
        [1.0],
        [],
    ],
)
def test_no_source_is_ever_a_block_off_its_weight(weights):
    end = 50_000
    taken = mixture.schedule(weights, end)
    assert sorted(place for places in taken for place in places) == list(range(end if weights else 0))
    for places, weight in zip(taken, weights):
        share = Fraction(weight) / sum(map(Fraction, weights))
        # The lag is greatest just before and just after a block.
        assert all(abs(run - at * share) < 1 and abs(run + 1 - (at + 1) * share) < 1 for run, at in enumerate(places))
        assert abs(len(places) - end * share) < 1


def test_blocks_grow_with_the_corpus():
    sizes = [10**14, 10**13, 5, 1]
    blocks, weights, places = mixture._plan(sizes, mixture.BLOCK, mixture.EXPONENT)
    assert places <= mixture.PLACES and blocks[2:] == [1, 1]
    assert all(len(at) >= n for at, n in zip(mixture.schedule(weights, places), blocks))


def test_turns_without_a_conversation_remove_none(spark):
    rows = [(1, 0, "user", "Hi"), (None, 0, "user", "Hi"), (None, 1, "user", "more"), (None, 0, "user", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.n_turns) for r in chat.render_chats(table).collect()] == [(1, 1)]


def test_the_pipeline_keeps_columns_named_like_its_own(spark):
    docs = documents(spark, ["a b c"] * 20).withColumn("position", F.lit("mine")).withColumn("epoch", F.lit(2))
    rows = corpus_pipeline.shard(spark, corpus_pipeline.mix_sources(spark, docs, ""), "").collect()
    assert {(r.position, r.epoch) for r in rows} == {("mine", 2)} and {r.doc_id for r in rows} == set(range(20))


def test_mixture_holds_every_document_and_follows_the_weights(spark):
    texts = [None, ""] + ["word " * 40] * 1500
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 10 == 0, "small").otherwise("large"))
    rows = mixture.interleave(docs, block=2000).collect()
    assert {r.doc_id for r in rows if r.epoch == 0} == set(range(len(texts)))
    ratio = len({r.position for r in rows if r.source == "small"}) / len({r.position for r in rows})
    assert abs(ratio - 1 / (1 + 9**0.7)) < 0.03


def test_final_slots_hold_the_sources_at_their_weights(spark):
    number = F.pmod(F.xxhash64("id"), F.lit(1000))
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), (3000 + number).cast("int")).alias("text"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
        F.lit("en").alias("lang"),
        (5 * (3000 + number)).alias("n_chars"),
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    rows = corpus_pipeline.shard(spark, mixed, "").select("doc_id", "source", "shard", "slot").collect()
    assert {r.doc_id for r in rows} == set(range(4000))
    weight = 1 / (1 + 9**0.7)
    for shard in range(16):
        own = [r.source == "small" for r in sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)]
        half = len(own) // 2
        assert all(abs(sum(part) / len(part) - weight) < 0.1 for part in (own[:half], own[half:]))


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        near_duplicates.near_duplicate_groups(docs),
        quality.score_quality(docs, quality.learn_quality(docs, labels)),
        toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
        top_k.top_k(vectors, F.col("vec_id") % 50 == 0),
        contamination.contaminated(docs, items),
        personal_data.find_personal_data(docs, personal_data.learn_selector(personal_data.candidate_spans(docs))),
        mixture.interleave(docs),
        url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        chat.render_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ):
        assert result.count() == 0
