"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed as little-endian unsigned 32-bit integers, the form in which
training shards keep them. tiktoken's pattern overflows its stack on very long runs of
white space, and one call holds all of a text's matches. So long texts are first cut
where no match of the pattern reaches across: before white space that follows something
else, and around runs of white space that are too long for the pattern.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.llm.bpe import SPACE, _byte_letters

#: What tokens never reach across, as tiktoken splits texts for this kind of vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut, and from which a run of white space is long.
STEP = 100_000
#: Each token's bytes with its rank, which is its id.
Ranks = tuple[tuple[bytes, int], ...]

_before_space = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
_long_space = re.compile(f"[{SPACE}]{{{STEP},}}")


def read_ranks(path: str) -> Ranks:
    """The ranks in a tiktoken file, or in the JSON file of a byte-level tokenizer without its special tokens."""
    with open(path, "rb") as file:
        content = file.read()
    if not path.endswith(".json"):
        return tuple((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, content.splitlines()) if token)
    spec = json.loads(content)
    byte = {letter: b for b, letter in enumerate(_byte_letters())}
    special = {t["content"] for t in spec["added_tokens"]}
    return tuple((bytes(map(byte.__getitem__, t)), i) for t, i in spec["model"]["vocab"].items() if t not in special)


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """The text in parts that can be encoded one by one, and whether a part is a single match of the pattern."""
    start = 0
    for run in _long_space.finditer(text) if len(text) > STEP else ():
        yield from ((part, False) for part in _steps(text[start : run.start()]))
        # The last white space before other characters isn't part of the run's match.
        start = run.end() - (run.end() < len(text))
        yield text[run.start() : start], True
    yield from ((part, False) for part in _steps(text[start:]))


def _steps(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > STEP and (cut := _before_space.search(text, start + STEP)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class ByteTokenizer:
    def __init__(self, ranks: Ranks) -> None:
        import tiktoken

        by_token = dict(ranks)
        self.by_pattern = tiktoken.Encoding("pattern", pat_str=PATTERN, mergeable_ranks=by_token, special_tokens={})
        self.as_one = tiktoken.Encoding("one", pat_str=r"(?s).+", mergeable_ranks=by_token, special_tokens={})
        tokens = [b""] * (max(by_token.values()) + 1)
        for token, i in ranks:
            tokens[i] = token
        self.bytes_of = pa.array(tokens, pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        found = [(self.as_one if one else self.by_pattern).encode_to_numpy(part, disallowed_special=()) for part, one in parts(text)]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def decode(self, packed: list[bytes | None]) -> pa.Array:
        ends = np.cumsum([0, *(len(p or b"") // 4 for p in packed)])
        _, ends_of_tokens, joined = self.bytes_of.take(pa.array(np.frombuffer(b"".join(p or b"" for p in packed), "<u4"))).buffers()
        ends = np.frombuffer(ends_of_tokens, np.int64)[ends]
        return pa.Array.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(ends), joined]).cast(pa.binary())


@cache
def tokenizer(ranks: Ranks) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def encode(text: Column, ranks: Ranks) -> Column:
    """Packed token ids of whole texts; strings of special tokens are plain text. Null and empty texts have none."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        own = tokenizer(ranks)
        return pa.array([own.encode(x).astype("<u4").tobytes() if x else b"" for x in texts.to_pylist()], pa.binary())

    return encoded(text)


def decode(packed: Column, ranks: Ranks) -> Column:
    """The bytes of packed token ids. They needn't be whole characters. Null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        return tokenizer(ranks).decode(lists.to_pylist())

    return decoded(packed)


def unpack(packed: Column) -> Column:
    """Packed token ids as an array. Null stays null."""

    @F.arrow_udf("array<long>")
    def unpacked(lists: pa.Array) -> pa.Array:
        return pa.array([None if p is None else np.frombuffer(p, "<u4") for p in lists.to_pylist()], pa.list_(pa.int64()))

    return unpacked(packed)
