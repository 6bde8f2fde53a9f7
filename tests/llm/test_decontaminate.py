import random
import re

from pyspark.sql import functions as F

from logtally.llm.decontaminate import ItemAutomaton, find_contamination, is_contaminated, remove_passages, words_of


def plain_words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, window=13):
    words = plain_words(text)
    hit, found = set(), set()
    for item, own in items:
        own = plain_words(own)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up(seed=2):
    rng = random.Random(seed)
    items = [(i, " ".join(rng.choices("abcé", k=rng.choice([0, 1, 4, 9, 13, 14, 40])))) for i in range(30)] + [(3, "A b.c"), (None, "a c a"), (50, None)]
    texts = [None, "", "--", "a", "a b c"]
    for _ in range(150):
        words = rng.choices("abcéxy", k=rng.randint(0, 40))
        own = (rng.choice(items)[1] or "").upper().split()
        at = rng.randint(0, len(words))
        texts.append("\t, ".join(words[:at] + own[: rng.randint(0, 40)] + words[at:]))
    return items, texts


def test_matches_brute_force_in_one_and_several_blocks(spark):
    items, texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (10**6, 90):
        got = find_contamination(docs, table, block_words=size).collect()
        for row in got:
            c = row.contamination
            assert (c.n_words, c.n_hit, list(c["items"])) == plain_hits(row.text, items), row.text


def test_long_items_only():
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("ab", k=60))) for i in range(5)]
    automaton = ItemAutomaton([(i, words_of(t.encode())) for i, t in items])
    for _ in range(200):
        text = " ".join(rng.choices("ab", k=80))
        spans, found = automaton.find(words_of(text.encode()))
        assert (80, sum(b - a for a, b in spans), sorted(map(str, found))) == plain_hits(text, items)


def test_cutting_and_clashing_columns(spark):
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"Keep this. {item.upper()}! and that", 7), (1, "clean", None), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_contamination(docs, items)
    assert found.columns == ["doc_id", "text", "spans", "contamination"]
    assert [r.text for r in remove_passages(found).orderBy(F.desc_nulls_last("spans")).collect()] == ["Keep this. ! and that", None, "clean"]
    assert found.where(is_contaminated()).count() == 1
    assert find_contamination(docs, items.limit(0)).where("contamination.n_hit > 0").count() == 0
    assert find_contamination(docs.limit(0), items).count() == 0
