"""Alignment of the tokens that two tokenizers make of the same text.

Tokenizer A is byte-level BPE, tokenizer B a sentencepiece model, which puts a space
before each text; A gets the same. A text's byte offsets where tokens of both end cut the
tokens into groups, and every A token of a group is linked to every B token of it. Links
that many documents share tell which tokens of the two vocabularies mean the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.llm import bytebpe
from logtally.session import new_work_dir

#: Characters of text that are aligned together.
STEP_CHARACTERS = 400_000
LINKS = "array<struct<a:int,b:int,n:int>>"
ALIGNED = f"struct<n_a:long,n_b:long,n_groups:long,groups:string,links:{LINKS}>"


def read_pieces(path: str) -> bytes:
    """A sentencepiece model, read once where the job starts and sent along with it."""
    with open(path, "rb") as file:
        return file.read()


class Tokens(NamedTuple):
    """The tokens of several texts: all ids, where each text's tokens begin, each token's end, and all bytes."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: memoryview

    def ends_of(self, i: int) -> tuple[list[int], memoryview]:
        """Where the tokens of text ``i`` end in it, and the bytes that they make."""
        first, last = self.starts[i], self.starts[i + 1]
        start = self.ends[first]
        return (self.ends[first + 1 : last + 1] - start).tolist(), self.joined[start : self.ends[last]]


def _tokens(lists: list, bytes_of: pa.Array) -> Tokens:
    ids = np.concatenate([np.asarray(x, np.int32) for x in lists])
    _, ends, joined = bytes_of.take(pa.array(ids)).buffers()
    return Tokens(ids, np.cumsum([0, *map(len, lists)]), np.frombuffer(ends, np.int64, len(ids) + 1), memoryview(joined).cast("B"))


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of either side end at or before each offset where both sides have an end."""
    after_a, after_b = dict(zip(a, range(1, len(a) + 1))), dict(zip(b, range(1, len(b) + 1)))
    common = sorted(after_a.keys() & after_b.keys())
    return list(map(after_a.__getitem__, common)), list(map(after_b.__getitem__, common))


class Aligner:
    def __init__(self, ranks: bytebpe.Ranks, pieces: bytes) -> None:
        import sentencepiece

        self.a = bytebpe.tokenizer(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(size)]
        self.names = pa.array([str(i) for i in range(max(size, len(self.a.bytes_of)))])
        self.b_bytes = pa.array(
            [bytes([int(n[3:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.large_binary()
        )

    def align(self, texts: list[str]) -> pa.Array:
        spaced = [" " + text for text in texts]
        a, b = _tokens([self.a.encode(t) for t in spaced], self.a.bytes_of), _tokens(self.b.encode(texts, num_threads=1), self.b_bytes)
        ends_a, ends_b, groups = [], [], []  # of each group among all tokens, and the number of groups of each text
        keep_a, keep_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        for i, text in enumerate(spaced):
            (in_a, made_a), (in_b, made_b) = a.ends_of(i), b.ends_of(i)
            source = text.encode()
            if len(source) == 1 or made_a != source or made_b != source:
                groups.append(0)
                continue
            cut_a, cut_b = common_ends(in_a, in_b)
            groups.append(len(cut_a))
            ends_a.append(np.array(cut_a))
            ends_b.append(np.array(cut_b))
            keep_a[a.starts[i] : a.starts[i + 1]] = keep_b[b.starts[i] : b.starts[i + 1]] = True
        sides = [_grouped(side.ids[keep], ends) for side, keep, ends in ((a, keep_a, ends_a), (b, keep_b, ends_b))]
        totals = [[kept[x:y].sum() for x, y in zip(side.starts, side.starts[1:])] for side, kept in ((a, keep_a), (b, keep_b))]
        written = pc.binary_join_element_wise(*(pc.binary_join(_lists(s.offsets, self.names.take(s.values)), ",") for s in sides), "|")
        written = pc.binary_join(_lists(np.cumsum([0, *groups]), written), ";")
        fields = [*(pa.array(x, pa.int64()) for x in (*totals, groups)), written, self.links(sides, np.array(groups))]
        return pa.StructArray.from_arrays(fields, ["n_a", "n_b", "n_groups", "groups", "links"])

    def links(self, sides: list[pa.ListArray], groups: np.ndarray) -> pa.Array:
        """Each text's linked pairs of ids, and how many links each has."""
        (ids_a, from_a, n_a), (ids_b, from_b, n_b) = ((s.values.to_numpy(), s.offsets.to_numpy()[:-1], np.diff(s.offsets.to_numpy())) for s in sides)
        size = n_a.astype(np.int64) * n_b
        group = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
        text = np.repeat(np.arange(len(groups)), groups)[group]
        width = len(self.b_bytes)
        pair = ids_a[from_a[group] + place // n_b[group]].astype(np.int64) * width + ids_b[from_b[group] + place % n_b[group]]
        pair, count = np.unique(text * (len(self.a.bytes_of) * width) + pair, return_counts=True)
        text, pair = np.divmod(pair, len(self.a.bytes_of) * width)
        fields = [pa.array(x.astype(np.int32)) for x in (pair // width, pair % width, count)]
        cuts = np.searchsorted(text, np.arange(len(groups) + 1))
        return _lists(cuts, pa.StructArray.from_arrays(fields, ["a", "b", "n"]))


def _lists(cuts: pa.Array | np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


def _grouped(ids: np.ndarray, ends: list[np.ndarray]) -> pa.ListArray:
    """The ids of all texts, cut after each group; ``ends`` count from each text's start."""
    before = np.cumsum([0, *(e[-1] for e in ends)])
    cuts = np.concatenate([[0], *(e + n for e, n in zip(ends, before))])
    return _lists(cuts, pa.array(ids, pa.int32()))


@cache
def _aligner(ranks: bytebpe.Ranks, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def steps_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Consecutive rows, first and after the last, whose texts are worked on together."""
    start, size = 0, 0
    for i, n in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        size += n
        if size > STEP_CHARACTERS or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def align(docs: DataFrame, ranks: bytebpe.Ranks, pieces: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``aligned`` in place of their text: groups of matching tokens, and linked pairs of ids.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; ``links`` holds each distinct pair with its
    number of links. Texts that are null, empty or changed by a tokenizer, so that their
    tokens don't join to the text again, have no tokens. A column ``aligned`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "aligned")]
    schema = StructType([*(docs.schema[c] for c in kept), *StructType.fromDDL(f"aligned {ALIGNED}")])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(ranks, pieces)
        for batch in batches:
            for start, end in steps_of(batch.column(text_col)):
                rows = batch.slice(start, end - start)
                found = own.align([x or "" for x in rows.column(text_col).to_pylist()])
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept), found], [*kept, "aligned"])

    return docs.mapInArrow(aligned, schema)


def rate_links(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_links``, ``n_best`` and ``count_sum`` in place of their ``links``.

    A pair's count is the number of rows that hold it. ``n_best`` counts the links whose
    pair has the highest count of its A token, and ``count_sum`` adds up the counts of all
    links. The rows are written once, so no text is tokenized twice. Pairs are counted
    before they are shuffled; both vocabularies bound their number. Each row's pairs then
    meet their counts in a join by pair. A frequent pair is in each row once at most, so
    no pair holds more than a small share of them.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(c for c in docs.columns if c != "links")).alias("doc"), "links").write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    links = docs.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("count"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")).write.parquet(f"{folder}/rated")
    rated = links.join(spark.read.parquet(f"{folder}/rated").hint("shuffle_hash"), ["a", "b"])
    sums = rated.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return docs.select("row", "doc").join(sums, "row", "left").select("doc.*", *figures)
