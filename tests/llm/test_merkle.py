from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logtally.llm import merkle

COLUMNS = "doc_id long, source string, text string, tree int, rank int"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def brute(leaves_of):
    """Every leaf's root and the digests of its proof, worked out over whole levels: ``{source: [leaf, ...]}``."""

    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([sha(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
        return found

    def siblings(levels, rank):
        return "".join(n for level, nodes in enumerate(levels[:-1]) for i, n in enumerate(nodes) if i // 3 == rank // 3 ** (level + 1) and i != rank // 3**level)

    sources = sorted(leaves_of, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels(leaves_of[s]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    return [
        (leaf, trees[s][-1][0], top[-1][0], sha(siblings(trees[s], rank) + siblings(top, n)))
        for n, s in enumerate(sources)
        for rank, leaf in enumerate(leaves_of[s])
    ]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_rows_against_whole_trees(spark, monkeypatch, levels):
    """Sources of one to 100 rows, one without a name; null and repeated ids, repeated rows, odd texts."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, "hot", f"text {i}", 0, 0) for i in range(100, 0, -1)] + [(5, "hot", "text 5", 0, 0), (None, "hot", None, 1, 2)]
    rows += [(i, None, "", None, None) for i in range(4)] + [(7, "é", "a\nb", 0, 0), (7, "z", "a\nb", 0, 0), (8, "z", "long " * 50_000, 0, 0)]
    rows += [(i, f"s{i}", "x", 0, 0) for i in range(9)]
    data = spark.createDataFrame(rows, COLUMNS)
    got = merkle.prove_rows(data, merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")), "source", "doc_id")
    got = got.select(*data.columns, "merkle.*", merkle.proof_digest(F.col("merkle.proof")).alias("all"), merkle.fold(F.col("merkle.leaf"), F.col("merkle.proof")).alias("folded"))
    got = got.collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, rows))
    leaves = {}
    for i, source, text, *_ in rows:
        parts = [f"{len(str(v).encode())}:{v}" if v is not None else "-" for v in (i, source, text)]
        leaves.setdefault(source, []).append((i is not None, i or 0, sha(*parts)))
    want = brute({s: [leaf for *_, leaf in sorted(found)] for s, found in leaves.items()})
    assert sorted((r.leaf, r.subroot, r.root, r.all) for r in got) == sorted(want)
    assert all(r.folded == r.root for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    data = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    got = merkle.prove_rows(data, merkle.row_digest(F.col("doc_id")), "source", "doc_id")
    changed = merkle.fold(merkle.row_digest(F.col("doc_id") + 1), F.col("merkle.proof"))
    assert got.where(changed == F.col("merkle.root")).count() == 0


def test_empty_table_and_values_that_look_alike(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert merkle.prove_rows(empty, merkle.row_digest(F.col("text")), "source", "doc_id").count() == 0
    row = spark.range(1).select(
        merkle.row_digest(F.lit("a"), F.lit("")).alias("a"), merkle.row_digest(F.lit(""), F.lit("a")).alias("b"), merkle.row_digest(F.lit("a"), F.lit(None)).alias("c")
    )
    assert len(set(row.first())) == 3
