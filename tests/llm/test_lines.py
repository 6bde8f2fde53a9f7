import random

from logtally.llm.lines import remove_repeated_lines


def plain(rows, window=3):
    seen, cut = set(), {}
    for key in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        every = (key[1] or "").split("\n")
        lines = [(i, x.strip(" \t\n\x0b\x0c\r")) for i, x in enumerate(every)]
        lines = [x for x in lines if x[1]]
        drop, last = set(), None
        for i in range(len(lines) - window + 1):
            run = tuple(x for _, x in lines[i : i + window])
            if run in seen:
                # Blank lines between two passages that touch go too.
                drop.update(range(lines[i - 1][0] + 1 if last == i - 1 else lines[i][0], lines[i + window - 1][0] + 1))
                last = i + window - 1
            seen.add(run)
        cut[key] = ("\n".join(x for i, x in enumerate(every) if i not in drop), len(drop)) if drop else (key[1], 0)
    return sorted(((r[0], *cut[r]) for r in rows), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(None, "a\nb\nc\nd"), (0, None), (1, ""), (2, "a\n\n b \nc"), (2, "a\n\n b \nc"), (3, "x\nx\nx\nx\nx\nx\nx"), (4, "\n\n\n\n")]
    rows += [(i, "\n".join(rng.choices(["a", "b", "", "c ", "d", "e"], k=rng.randint(0, 12)))) for i in range(5, 150)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line int").repartition(5)
    got = remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "n_removed_lines"]
    assert sorted(((r.doc_id, r.text, r.n_removed_lines) for r in got.collect()), key=str) == plain(rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_remaining_lines_stay_as_they_were(spark):
    notice = "# a\n\n  # b\n# c\n"
    code = "\ndef f():\r\n    if x:\n\n\treturn 1  \n"
    docs = spark.createDataFrame([(1, notice), (2, notice + code), (3, "x\n" + notice + code + "last")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (notice, 0), 2: (code, 4), 3: ("x\nlast", 9)}
