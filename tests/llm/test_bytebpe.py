import os
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtally.llm import bytebpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(f"{FOLDER}/byte_bpe_50k.tiktoken"), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def ranks():
    return bytebpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def own(ranks):
    return bytebpe.ByteTokenizer(ranks)


@pytest.fixture(scope="module")
def library():
    """Another library with the same vocabulary. It has no trouble with long white space."""
    found = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    found.encode_special_tokens = True
    return found


def same(own, library, text):
    got = own.encode(text)
    assert got.tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.decode([got.astype("<u4").tobytes()]).to_pylist() == [text.encode()]


def test_both_kinds_of_file_hold_the_same_ranks(ranks):
    assert dict(bytebpe.read_ranks(f"{FOLDER}/byte_bpe_50k.json")) == dict(ranks)


def test_odd_texts(own, library):
    for text in ("a", " ", "I'll  we've\n\n x", "<|endoftext|>", "漢字 é́ \x1c\x85　x", "".join(map(chr, range(0x3000)))):
        same(own, library, text)


def test_cuts_change_no_token(own, library, monkeypatch):
    text = "It's  12 \n\n\t ab!?  　　x 'll \r\n" * 20 + "    "
    whole = own.encode(text).tolist()
    for step in (1, 2, 3, 7, 50):
        monkeypatch.setattr(bytebpe, "STEP", step)
        monkeypatch.setattr(bytebpe, "_long_space", bytebpe.re.compile(f"[{bytebpe.SPACE}]{{{max(step, 2)},}}"))
        assert len(list(bytebpe.parts(text))) > 10
        assert own.encode(text).tolist() == whole == library.encode(text).ids


def test_very_long_texts(own, library):
    n = 1_200_000
    for text in (" " * n + "x", "x" + "\n" * n, "a" * n, "x " * n, ("ab " * 50_000 + " " * 150_000) * 3 + "."):
        same(own, library, text)


def test_columns(spark, ranks):
    """Null, empty and repeated texts, and an empty table."""
    data = spark.createDataFrame([(1, "Hello  World"), (2, None), (2, ""), (None, "Hello  World")], "doc_id long, text string")
    packed = data.select(bytebpe.encode(data.text, ranks).alias("ids"))
    got = packed.select("ids", bytebpe.unpack(packed.ids).alias("list"), bytebpe.decode(packed.ids, ranks).alias("text")).collect()
    assert sorted(bytes(r.text) for r in got) == [b"", b"", b"Hello  World", b"Hello  World"]
    assert all(r.list == np.frombuffer(r.ids, "<u4").tolist() for r in got)
    assert data.limit(0).select(bytebpe.encode(data.text, ranks)).count() == 0


def test_characters_of_every_kind(own, library):
    codes = [c for c in range(0x3000, sys.maxunicode + 1, 61) if not 0xD800 <= c < 0xE000]
    same(own, library, " ".join(f"ab{chr(c)}cd {chr(c)}9" for c in codes))
