"""Merkle proofs against a plain recursive version, on invented rows."""

import hashlib

import pytest

from streamlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, size long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def built(digests):
    """The root over some digests, and each one's siblings on its way there."""
    proofs, level = [""] * len(digests), [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 3):
            run = level[k : k + 3]
            for own in run:
                for i in own[1]:
                    proofs[i] += "".join(d for d, members in run if members is not own[1])
            above.append((sha(*(d for d, _ in run)), [i for _, members in run for i in members]))
        level = above
    return level[0][0], proofs


def expected(rows):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:5]))) for s in names}
    trees = {s: built([leaf_of(r[:5]) for r in group]) for s, group in groups.items()}
    root, above = built([trees[s][0] for s in names])
    return sorted(
        (str(r[0]), leaf_of(r[:5]), trees[s][0], root, sha(trees[s][1][i] + up), r[4] == r[5])
        for s, up in zip(names, above, strict=True)
        for i, r in enumerate(groups[s])
    )


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).repartition(5)
    got = merkle.audited_documents(docs).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got)


@pytest.mark.parametrize("unit_bits, levels", [(13, 8), (3, 2)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, unit_bits, levels):
    monkeypatch.setattr(merkle, "UNIT_BITS", unit_bits)
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sources = ["hot"] * 90 + ["é", "a", "a", None, None, None, "lone", "", "b", "Z"]
    rows = []
    for i in range(300):
        text = [None, "", "two\nlines", "x" * i, "long " * 5000][i % 5]
        # Every seventh text is made up to have changed on its way.
        rows.append((i * 7 % 300, sources[i % 100], None if i % 3 else "en", i if i % 4 else None, text, "changed" if i % 7 == 0 else text))
    rows += [rows[5], rows[5], (None, "hot", None, None, "no id", "no id"), (None, None, None, None, None, None)]
    assert found(spark, rows) == expected(rows)


def test_small_datasets(spark):
    one = [(4, "s", "en", 3, "abc", "abc")]
    assert found(spark, one) == expected(one)
    assert found(spark, one)[0][1] == found(spark, one)[0][3]
    assert found(spark, []) == []
