"""Token alignment against all pairs of overlapping tokens. The texts are made up for the test."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from runnel.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")

TEXTS = [
    None, "", " ", "a", "the cat sat on the mat", "the cat  sat\n\n on\tthe mat.", "naïve café 漢字 😀 übergroß", "<|endoftext|> <s> </s>",
    "marked ▁ with the other tokenizer's space", "x" * 3000, "  odd   spaces \r\n", "the cat sat on the mat", "it's 12,345.67 o'clock" * 40,
]


def encoders():
    """Ids and token bytes by the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(f"{FOLDER}/{alignment.BYTE_LEVEL}")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{alignment.PIECES}")
    return lambda text: byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode


def brute_force(texts):
    tokens = [alignment.byte_level(f"{FOLDER}/{alignment.BYTE_LEVEL}").tokens, alignment.pieces(f"{FOLDER}/{alignment.PIECES}").tokens]
    docs = []
    for text in texts:
        spans = []
        for encode, names in zip(encoders(), tokens):
            at, out = 0, []
            for i in encode(text) if text else []:
                out.append((at, at + len(names[i]), i))
                at += len(names[i])
            if text and b"".join(names[i] for _, _, i in out) != (" " + text).encode():
                spans = [[], []]
                break
            spans.append(out)
        a, b = spans
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        ids = lambda side, low, high: ",".join(str(x[2]) for x in side if low < x[1] <= high)
        groups = ";".join(f"{ids(a, low, high)}|{ids(b, low, high)}" for low, high in zip([0, *ends], ends))
        docs.append((len(a), len(b), len(ends), links, sha256(groups.encode()).hexdigest() if a else ""))
    counts = Counter(pair for doc in docs for pair in set(doc[3]))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
        for n_a, n_b, n_groups, links, digest in docs
    ]


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST, 20])
def test_links_match_all_overlapping_pairs(spark, broadcast):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab é\n.'1漢 ", k=rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs int, row string")
    got = alignment.align_tokenizers(docs, broadcast=broadcast).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(texts)


def test_windows_beyond_those_remembered_are_aligned_alike(monkeypatch):
    sides = alignment.byte_level(f"{FOLDER}/{alignment.BYTE_LEVEL}"), alignment.pieces(f"{FOLDER}/{alignment.PIECES}")
    keeps, works_anew = alignment.Aligner(*sides), alignment.Aligner(*sides)
    want = [keeps.align(t) for t in TEXTS]
    monkeypatch.setattr(alignment, "MEMO", 0)
    for text, kept in zip(TEXTS, want):
        assert all((x == y) if isinstance(x, (int, str)) else x.tolist() == y.tolist() for x, y in zip(works_anew.align(text), kept))


def test_an_empty_table_has_no_alignment(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []
