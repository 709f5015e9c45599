"""Word index, related words, keyword cover and bursts against brute force; all rows are made up for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from math import log

import pytest

from runnel.operators.associations import related_items
from runnel.operators.bursts import bursts
from runnel.operators.cover import greedy_cover
from runnel.plans import keywords
from runnel.streaming import word_index
from runnel.streaming.arrivals import MESSAGE_LOG_SCHEMA, message_stream

START = datetime(2024, 5, 1)


def test_index_goes_on_and_finds_phrases(spark, tmp_path):
    def land(*rows):
        log = [(None, text and text.encode(), "lines", part, offset, START, 0) for part, offset, text in rows]
        spark.createDataFrame(log, MESSAGE_LOG_SCHEMA).write.mode("append").parquet(f"{tmp_path}/log")
        messages = message_stream(spark, f"{tmp_path}/log")
        word_index.start_word_index(messages, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()

    land((0, 7, "Café, B2B café"), (0, 9, None), (1, 7, "the cat and the cat sat"), (1, 300_000, "The CAT"))
    land((0, 7, "Café, B2B café"), (0, 3, "café!"), (1, 8, "..."))  # a copy, a late message, one without words
    index = word_index.read_index(spark, f"{tmp_path}/state")
    rows = {(r.word, r.partition): r for r in word_index.whole_postings(index).collect()}
    assert sorted(rows) == [("and", 1), ("b2b", 0), ("café", 0), ("cat", 1), ("sat", 1), ("the", 1)]
    cafe = rows["café", 0]
    assert (cafe.messages, cafe.occurrences) == (2, 3)
    assert [(p.offset, p.positions) for p in cafe.postings] == [(3, [0]), (7, [0, 2])]

    def find(*phrase):
        return sorted(tuple(r) for r in word_index.find_phrase(index, phrase).collect())

    assert find("the", "cat") == [(1, 7, 0), (1, 7, 3), (1, 300_000, 0)]
    assert find("the", "cat", "and", "the") == [(1, 7, 0)]
    assert find("cat", "the") == find("dog") == find() == []


def test_related_items_by_hand(spark):
    chance = random.Random(3)
    sets = [sorted(chance.sample("abcdefgh", chance.randint(1, 5))) for _ in range(60)]
    held, met = Counter(x for s in sets for x in s), Counter(p for s in sets for p in combinations(s, 2))
    n, want = len(sets), {}
    for (a, b), both in met.items():
        cells = {(1, 1): both, (1, 0): held[a] - both, (0, 1): held[b] - both, (0, 0): n - held[a] - held[b] + both}
        if both * n > held[a] * held[b]:
            g = 0
            for (i, j), seen in cells.items():
                usual = (held[a] if i else n - held[a]) * (held[b] if j else n - held[b]) / n
                g += 2 * seen * log(seen / usual) if seen else 0
            for x, y in ((a, b), (b, a)):
                want.setdefault(x, []).append((-round(g, 3), y, both))
    rows = related_items(spark.createDataFrame([(s,) for s in sets + [[], None]], "words array<string>"), "words", top=2)
    got = {(r.word, r.position): (-r.score, r.other, r.both) for r in rows.collect()}
    assert got == {(x, i): link for x, links in want.items() for i, link in enumerate(sorted(links)[:2], 1)}


def test_related_items_leave_out_nulls_and_order_ties_by_code_point(spark):
    sets = [["b", "é"], ["b", "Z"]] * 2 + [[None], ["c", None], ["c"], ["c"], []]  # equal sets count each
    rows = related_items(spark.createDataFrame([(s,) for s in sets], "words array<string>"), "words", top=5).collect()
    assert sorted(r[:4] for r in rows) == [("Z", 1, "b", 2), ("b", 1, "Z", 2), ("b", 2, "é", 2), ("é", 1, "b", 2)]
    assert {r.score for r in rows} == {round(4 * log(2) + 4 * log(2 / 3) + 8 * log(4 / 3), 3)}
    assert related_items(spark.createDataFrame([([None],)], "words array<string>"), "words", top=5).isEmpty()


@pytest.mark.parametrize("lookahead", [1, 3, 14])
def test_cover_takes_the_most_useful_label_each_time(spark, lookahead):
    chance = random.Random(lookahead)
    hits = [(m, label) for m in range(80) for label in "abcdefghij" if chance.random() < 0.15]
    open_ones = {label: {m for m, other in hits if other == label} for label in "abcdefghij"}
    want = {label: (len(found), None, 0) for label, found in open_ones.items()}
    for position in range(1, 11):
        label = min(open_ones, key=lambda x: (-len(open_ones[x]), x))
        covered = open_ones[label]
        if not covered:
            break
        want[label] = (want[label][0], position, len(covered))
        open_ones = {x: found - covered for x, found in open_ones.items()}
    rows = greedy_cover(spark.createDataFrame(hits, "m int, label string"), ["m"], "label", lookahead).collect()
    assert {r.label: (r.messages, r.position, r.new_messages) for r in rows} == want


def test_cover_of_the_watch_list_loses_no_message(spark, sf001):
    rows = keywords.watch_list_cover(spark, sf001).collect()
    watched = keywords.keyword_watch(spark, sf001).select("partition", "offset", "keyword")
    assert len(rows) == keywords.keyword_rule_table(spark, sf001).count()
    assert sum(r.new_messages for r in rows) == watched.select("partition", "offset").distinct().count()
    kept = watched.where(watched.keyword.isin([r.keyword for r in rows if r.position]))
    assert kept.select("partition", "offset").distinct().count() == sum(r.new_messages for r in rows)
    assert greedy_cover(watched.limit(0), ["partition", "offset"], "keyword").isEmpty()


def best_runs(gains, price):
    """The best disjoint runs, by trying every choice of windows."""
    best = (0.0, 0, [])
    for chosen in range(1 << len(gains)):
        inside = [i for i in range(len(gains)) if chosen >> i & 1]
        firsts = [i for i in inside if i - 1 not in inside]
        total = sum(gains[i] for i in inside) - price * len(firsts)
        if (total, -len(inside)) > (best[0] + 1e-9, best[1]):
            lasts = [i for i in inside if i + 1 not in inside]
            best = (total, -len(inside), list(zip(firsts, lasts)))
    return best[2]


def test_bursts_are_the_heaviest_runs(spark):
    chance = random.Random(8)
    rows, windows = [], [0, 1, 2, 4, 5, 6, 7, 9, 10, 11]  # no row at all falls in the others
    for w in windows:
        often = {2: "x", 4: "x", 7: "x", 9: "y"}.get(w)
        words = [chance.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)] + [often or "a"] * 5
        rows += [(word, START + timedelta(minutes=5 * w, seconds=chance.randint(0, 299))) for word in words]
    chance.shuffle(rows)
    place = {w: i for i, w in enumerate(windows)}
    counts = Counter((word, place[(ts - START) // timedelta(minutes=5)]) for word, ts in rows)
    own, total = Counter(word for word, _ in rows), 17
    want = []
    for word in own:
        p = own[word] / len(rows)
        gains = [counts[word, i] * log(10) - total * log(1 + 9 * p) for i in range(len(windows))]
        for first, last in best_runs(gains, log(len(windows))):
            weight = sum(gains[first : last + 1]) - log(len(windows))
            times = (START + timedelta(minutes=5 * windows[first]), START + timedelta(minutes=5 * windows[last] + 5))
            hits = sum(counts[word, i] for i in range(first, last + 1))
            want.append((word, *times, hits, round(p * total * (last - first + 1), 6), round(weight, 6)))
    table = spark.createDataFrame(rows, "word string, ts timestamp")
    got = [(*r[:4], round(r[4], 6), round(r[5], 6)) for r in bursts(table, "word", "ts", "5 minutes").collect()]
    assert sorted(got) == sorted(want)
    assert {"x", "y"} <= {r[0] for r in got}
    assert bursts(table.limit(0), "word", "ts", "5 minutes").isEmpty()
