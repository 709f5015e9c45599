"""The manifest against a tree built level by level. The documents are made up for the test."""

from hashlib import sha256

from runnel.llm import manifest

DOC = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc[:5]))


def root_and_proofs(leaves):
    """The root, and each leaf's siblings as (digest or None, is left)."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            proof.append((level[i ^ 1], i % 2 == 1) if i ^ 1 < len(level) else (None, False))
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], proofs


def expected(docs):
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0], leaf_of(d)))
        trees[lang] = members, *root_and_proofs([leaf_of(d) for d in members])
    root, above = root_and_proofs([trees[lang][1] for lang in langs])
    rows = []
    for lang, up in zip(langs, above):
        members, subroot, proofs = trees[lang]
        for doc, proof in zip(members, proofs):
            way = [s for s in proof + up if s[0]]
            rows.append((doc[0], leaf_of(doc), subroot, root, h(*(s for s, _ in way))))
    return sorted(rows)


def test_roots_and_proofs_match_a_tree_built_by_levels(spark, tmp_path):
    docs = [(i * 3, f"s{i % 3}" if i % 7 else None, ("de", "en", "é", None)[min(i % 9, 3)], i % 50 or None, "né " * (i % 4), "x", 1) for i in range(1, 150)]
    docs += [(500, "s", "zz", 1, None, "x", 1)] + [docs[3]] * 2 + [(12, "other", docs[3][2], 2, "", "x", 1)]
    spark.createDataFrame(docs, DOC).write.parquet(f"{tmp_path}/documents.parquet")
    # Builders of eight leaves make several rounds.
    rows = manifest.tampered_documents(spark, str(tmp_path), height=3).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows) == expected(docs)


def test_changed_documents_are_found(spark):
    leaves = [("en", i, h(str(i)), h(str(i)) if i != 5 else h("changed")) for i in range(20)]
    rows = manifest.prove_documents(spark.createDataFrame(leaves, "lang string, doc_id long, leaf string, claimed string")).collect()
    assert [r.doc_id for r in rows if not r.verified] == [5]
    assert all((r.folded_root == r.root) == r.verified for r in rows)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(None, 1, "ab", "ab")], "lang string, doc_id long, leaf string, claimed string")
    row = manifest.prove_documents(one).first()
    assert row.root == row.subroot == "ab" and row.proof_sha256 == h() and row.verified
    assert manifest.prove_documents(one.limit(0)).collect() == []


def test_log_places_follow_the_order_of_completion():
    for leaves in range(1, 40):
        height = manifest.levels_above(leaves)
        level, log = [str(i) for i in range(leaves)], manifest.append_nodes([str(i) for i in range(leaves)], height)
        for step in range(height + 1):
            assert [log[manifest.log_place(i, step, leaves)] for i in range(len(level))] == level
            level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
        assert len(log) == manifest.log_place(0, height, leaves) + 1
