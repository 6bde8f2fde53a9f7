"""Byte-pair encoding and decoding with a vocabulary file of the tokenizers library.

Words that begin alike share the work. The encoding of a prefix always ends in one last
token whose removal leaves the encoding of a shorter prefix, so a trie of the distinct
words can be walked depth first with one last token per node. A node's token is the
suffix that the token before it accepts as a neighbour. Sorted words visit the trie in
that order; the path from the root is the only part of it that is held. Along with each
last token goes the longest end of the prefix that some token starts with: it names all
tokens that can end at the next letter.
"""

from __future__ import annotations

import json
import re
import sys
from functools import cache
from itertools import chain
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words whose tokens a worker keeps, and pairs of tokens that it has compared. A full store is emptied.
STORED_WORDS = 400_000
STORED_PAIRS = 1_500_000
#: Characters of text whose distinct words are encoded together.
STEP_CHARACTERS = 4_000_000
#: The characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NEVER = 1 << 60


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Model(NamedTuple):
    """A vocabulary file, and what the tokenizers library takes as letters and numbers.

    Its Unicode version differs from Python's, so the classes are asked from it.
    """

    json: bytes
    letters: str
    numbers: str
    #: Characters that Python and the library lower-case differently, each with its lower case.
    lower: tuple[tuple[str, str], ...]


def read_model(path: str) -> Model:
    """A vocabulary file, read once where the job starts and sent along with it."""
    with open(path, "rb") as file:
        return Model(file.read(), *_character_classes())


@cache
def _character_classes() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    from tokenizers import Regex, normalizers, pre_tokenizers

    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    classes = []
    for name in (r"\p{L}", r"\p{N}"):
        cut = pre_tokenizers.Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str
        classes.append("".join(part for i in range(0, len(every), 2048) for part, _ in cut(every[i : i + 2048])))
    lower = normalizers.Lowercase().normalize_str("\n".join(every.replace("\n", ""))).split("\n")
    differ = tuple((c, low) for c, low in zip(every.replace("\n", ""), lower) if c.lower() != low)
    return _ranges(classes[0]), _ranges(classes[1]), differ


def _ranges(characters: str) -> str:
    """The sorted characters as the inside of a bracket expression."""
    found: list[list[int]] = []
    for c in map(ord, characters):
        if found and found[-1][1] == c - 1:
            found[-1][1] = c
        else:
            found.append([c, c])
    return "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in found)


#: A token: its number of letters, its text, which tokens before it fit, and its id in bytes.
Last = tuple[int, str, dict[str, bool], bytes]


class WordTokenizer:
    """Encodes and decodes as the library does for a lower-casing vocabulary with word ends."""

    def __init__(self, source: Model) -> None:
        spec = json.loads(source.json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): r for r, m in enumerate(model["merges"])}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        plain = split.replace(r"\s", " ").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        self.plain_pieces = re.compile(plain).findall  # of ASCII in lower case
        for name, inside in ((r"\s", SPACE), (r"\p{L}", source.letters), (r"\p{N}", source.numbers)):
            split = split.replace(name, inside)
        self.pieces = re.compile(split).findall
        # The library lower-cases letter by letter, so a last sigma is like any other.
        # Spaces outside ASCII become plain ones.
        spaces = re.findall(f"[{SPACE}]", "".join(map(chr, range(128, 0x3001))))
        changed = dict(source.lower) | {"Σ": "σ"} | dict.fromkeys(spaces, " ")
        self.changed, self.lower = frozenset(changed), str.maketrans(changed)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.letters = dict(enumerate(_byte_letters()))
        self.starts = {"".join(letters[:n]) for letters in map(self.symbols, self.ids) for n in range(len(letters) + 1)}
        self.packed = {token: np.int32(i).tobytes() for token, i in self.ids.items()}
        self.spines: dict[str, tuple[list, list] | None] = {}
        self.fits: dict[str, dict[str, bool]] = {}
        self.endings: dict[str, tuple[str, list[Last]]] = {}
        # Lower-cased text has no capitals, so these can stand for special tokens there.
        self.marks = {s.upper(): np.int32(i).tobytes() for s, i in self.special.items()}
        self.words = dict(self.marks)
        self.text_of = pa.array([self.tokens.get(i, "") for i in range(max(self.tokens) + 1)])

    def symbols(self, token: str) -> list[str]:
        letters = list(token.removesuffix(self.end))
        if token.endswith(self.end) and letters:
            letters[-1] += self.end
        return letters

    def spine(self, token: str) -> tuple[list, list] | None:
        """The tokens at the left and at the right edge of ``token`` while it is merged.

        Each comes with the rank of the merge that ends it. None if merging the token's
        own letters doesn't give the token.
        """
        if token in self.spines:
            return self.spines[token]
        parts = self.symbols(token)
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole = len(parts) == 1 and token in self.ids
        self.spines[token] = found = ([*left, (token, NEVER)], [*right, (token, NEVER)]) if whole else None
        return found

    def neighbours(self, a: str, b: str) -> bool:
        """Whether the letters of ``a`` and ``b``, merged together, give just these two."""
        left, right = self.spine(a), self.spine(b)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[1][i], right[0][j]
            across = self.rank.get((x, y), NEVER)
            if across < x_ends and across <= y_ends and across < NEVER:  # of equal merges the left one comes first
                return False
            if x_ends == y_ends == NEVER:
                return True
            i, j = i + (x_ends <= y_ends), j + (y_ends < x_ends)

    def ending(self, letters: str) -> tuple[str, list[Last]]:
        """The longest end of ``letters`` that some token starts with, and the tokens that end there."""
        tokens, size = [], len(letters.removesuffix(self.end))
        for start in range(size):
            token = letters[start:]
            if token in self.ids and self.spine(token) is not None:
                tokens.append((size - start, token, self.fits.setdefault(token, {"": True}), self.packed[token]))
        while letters not in self.starts:
            letters = letters[1:]
        return letters, tokens

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The token ids of distinct words as 32-bit integers, each prefix worked out once."""
        found, path, ends, before = {}, [(0, "")], [""], ""  # the last token and the ending of each prefix
        endings, end = self.endings, self.end
        for word, source in sorted((w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters), w) for w in words):
            size = len(word)
            shared, most = 0, min(size - 1, len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1 :], ends[shared + 1 :]
            ending = ends[shared]
            for n, letter in enumerate([*word[shared:-1], word[-1] + end], shared + 1):
                letters = ending + letter
                known = endings.get(letters)
                if known is None:
                    known = endings[letters] = self.ending(letters)
                ending, tokens = known
                for token in tokens:
                    last = path[n - token[0]][1]
                    fit = token[2].get(last)
                    if fit is None:
                        fit = token[2][last] = self.neighbours(last, token[1])
                    if fit:
                        break
                else:
                    raise ValueError(f"the vocabulary can't encode {source!r}")
                path.append(token)
                ends.append(ending)
            ends.pop()
            length, _, _, packed = path.pop()
            tokens, start = [packed], size - length
            while start:
                length, _, _, packed = path[start]
                tokens.append(packed)
                start -= length
            tokens.reverse()
            found[source] = b"".join(tokens)
            before = word[:-1]
        return found

    def _lower(self, text: str) -> str:
        if not text.isascii():
            text = normalize("NFC", text)
            if not self.changed.isdisjoint(text):
                text = text.translate(self.lower)
        return text.lower()

    def _prepare(self, text: str) -> str:
        """The text in lower case, with special tokens as words in capitals."""
        if not any(s in text for s in self.special):
            return self._lower(text)
        return " ".join(part.upper() if i % 2 else self._lower(part) for i, part in enumerate(self.cut(text)))

    def _encode(self, texts: list[str]) -> pa.ListArray:
        if len(self.words) > STORED_WORDS:
            self.words = dict(self.marks)
        if len(self.endings) + sum(map(len, self.fits.values())) > STORED_PAIRS:
            self.fits.clear()
            self.endings.clear()
        chunks = pc.ascii_split_whitespace(pa.array(map(self._prepare, texts), pa.string()))
        distinct = chunks.flatten().dictionary_encode()
        names = distinct.dictionary.to_pylist()
        pieces = {c: self.plain_pieces(c) if c.isascii() else self.pieces(c) for c in names if c not in self.words}
        self.words.update(self.encode_words(set(chain.from_iterable(pieces.values())) - self.words.keys()))
        tokens = self.words.__getitem__
        # A chunk of several pieces is stored like a word; as a word it would be cut in the same way.
        self.words.update((c, b"".join(map(tokens, p))) for c, p in pieces.items() if len(p) != 1)
        found = _lists(list(map(tokens, names))).take(distinct.indices)
        return pa.ListArray.from_arrays(found.offsets.take(chunks.offsets), found.values)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        found, step, size = [], [], 0
        for text in texts:
            step.append(text)
            size += len(text)
            if size > STEP_CHARACTERS:
                found.append(self._encode(step))
                step, size = [], 0
        return pa.concat_arrays([*found, self._encode(step)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of token ids: the tokens, joined by spaces."""
        tokens = self.text_of.take(ids.flatten())
        ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(ids), 0).to_numpy()]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit integers from their bytes."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


@cache
def _tokenizer(model: Model) -> WordTokenizer:
    return WordTokenizer(model)


def encode(text: Column, model: Model) -> Column:
    """Token ids of whole texts, without added special tokens. Null and blank texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _tokenizer(model).encode([x or "" for x in texts.to_pylist()])

    return encoded(text)


def decode(ids: Column, model: Model) -> Column:
    """The text of token ids, special tokens included. Null ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _tokenizer(model).decode(lists)

    return decoded(ids)
