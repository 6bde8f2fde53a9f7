import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm import align, bytebpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(f"{FOLDER}/piece_bpe_32k.model"), reason="TOKENIZER_DIR names no vocabulary")

TEXTS = [
    "Hello world, it's 2026!", "Hello  World", None, "", " ", "\n\n a\tb", "漢字とかな ünïcödé 😀", "a▁b", "<s> </s><unk><|endoftext|> <0x41>",
    "Hello world, it's 2026!", "x" * 40 + "   " * 9 + "q", "\x00", "ﬁ ½ ①", "word " * 30_000, "strawberries " * 3 + "antidisestablishmentarianism",
]


def brute():
    """Tokens with their offsets from both libraries, groups by comparing offsets one by one, all pairs of a group."""
    a_model, b_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a_model.encode_special_tokens = True
    letters = {letter: b for b, letter in enumerate(bytebpe._byte_letters())}
    found = []
    for text in TEXTS:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        of_a = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        of_b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        groups = []
        if text and b"".join(of_a) == b"".join(of_b) == b" " + text.encode():
            left, right, at_a, at_b = [], [], 0, 0
            while a or b:
                if at_a <= at_b:
                    at_a += len(of_a.pop(0))
                    left.append(a.pop(0))
                else:
                    at_b += len(of_b.pop(0))
                    right.append(b.pop(0))
                if at_a == at_b:
                    groups.append((left, right))
                    left, right = [], []
        found.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in found]
    count = Counter(pair for of_text in links for pair in of_text)
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for groups, of_text in zip(found, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sha256(text.encode()).hexdigest(),
            of_text.total(), sum(n for p, n in of_text.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in of_text.items()),
        )


def test_against_brute_force(spark):
    """Odd, null, empty, repeated and long texts; columns with the names used inside."""
    ranks, pieces = bytebpe.read_ranks(f"{FOLDER}/byte_bpe_50k.json"), align.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    data = spark.createDataFrame([(i, 1, text) for i, text in enumerate(TEXTS)], "row long, count int, text string").repartition(3)
    docs = align.align(data, ranks, pieces).select("row", F.col("count").alias("a"), "aligned.*").withColumn("groups", F.sha2("groups", 256))
    got = {r.row: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in align.rate_links(docs).collect()}
    assert [got[i] for i in range(len(TEXTS))] == list(brute())
    assert align.rate_links(docs.limit(0)).count() == 0


def test_only_empty_texts():
    ranks, pieces = bytebpe.read_ranks(f"{FOLDER}/byte_bpe_50k.json"), align.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    assert align.Aligner(ranks, pieces).align(["", ""]).to_pylist() == [{"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "links": []}] * 2
    assert bytebpe.ByteTokenizer(ranks).decode([b"", None]).to_pylist() == [b"", b""]


def test_tokens_that_meet_late():
    assert align.common_ends([1, 3, 6], [2, 3, 4, 5, 6]) == ([2, 3], [2, 5])
    assert align.common_ends([], []) == ([], [])
