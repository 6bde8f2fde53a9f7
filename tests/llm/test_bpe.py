import os
import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logtally.llm.bpe import WordTokenizer, decode, encode, read_model

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    return WordTokenizer(read_model(PATH))


def same(library, own, texts):
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = own.encode(texts).to_pylist()
    assert next(((t, w, g) for t, w, g in zip(texts, want, got) if w != g), None) is None
    assert own.decode(pa.array(got, pa.list_(pa.int32()))).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in got]


def test_every_character_between_letters(library, own):
    codes = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    if not os.environ.get("ALL_CHARACTERS"):
        codes = [*range(0x3000), *codes[0x3000::97]]
    same(library, own, [f"ab{chr(c)}cd {chr(c)}" for c in codes])


def test_random_words(library, own):
    rng = random.Random(3)
    tokens = [t.removesuffix("</w>") for t in own.ids if t.removesuffix("</w>").isascii()]
    texts = ["".join(rng.choices("abcdeinorst'", k=rng.randint(1, 30))) for _ in range(30_000)]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(30_000)]
    texts += [c * n for c in "aeho!.=-" for n in range(1, 70)]
    same(library, own, texts)


def test_odd_texts(library, own):
    same(library, own, ["", " ", "\x1c \x85　", "I'LL we'Re 's ''s 12½ ΑΣ Σ", "a<|endoftext|> B<|startoftext|><|endoftext|>", "é ́e", "<|endoftext|", "word " * 50_000])


def test_columns(spark, own):
    model = read_model(PATH)
    rows = [(1, "Hello  World"), (2, None), (2, ""), (None, "Hello  World")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    ids = data.select("doc_id", encode(data.text, model).alias("ids"))
    got = ids.select("ids", decode(ids.ids, model).alias("text")).collect()
    hello = own.encode(["hello world"]).to_pylist()[0]
    assert sorted((r.ids, r.text) for r in got) == [([], ""), ([], ""), (hello, "hello</w> world</w>"), (hello, "hello</w> world</w>")]
    assert data.limit(0).select(encode(data.text, model)).count() == 0
