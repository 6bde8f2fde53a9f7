"""Passages that documents share, exactly or nearly, found by compact windows.

A text is a sequence of hashed five-word shingles. The smallest shingle of a passage is its
signature, and the Cartesian tree of the hashes groups all passages with the same smallest
shingle into one compact window. Similar passages always have some shingles in a row in
common, so the windows are those of runs of that length. A run can only stand in two texts
if both have its signature. Most signatures are in one text only, so few runs are looked up.

Exact passages are found by their own runs. Equality carries over from one document to the
next, so each is linked to the first one with the same run. For near passages, the texts
around common runs are compared. Of texts that are copies, only the first is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.align import steps_of
from logtally.llm.components import connected_components
from logtally.llm.toxicity import passages
from logtally.operators.sizing import fits_broadcast
from logtally.session import new_work_dir
from logtally.sinks.tables import session_setting

SHINGLE_WORDS = 5
#: Words of the shortest passage.
LEAST_WORDS = 50
SIMILARITY = 0.8
#: Bits of the map of repeated signatures. Where two share a bit, more runs are looked up than needed.
MAP_BITS = 1 << 26
#: What a shingle is multiplied with to pick signatures.
SIGNATURE_MIXER = np.uint64(xxhash.xxh64_intdigest(b"\0", 3) | 1)
_BLOCK_BITS = 1 << 15  # of one result of bitmap_construct_agg
#: What the hash of a shingle is multiplied with, once for each place of a run.
RUN_MIXER = xxhash.xxh64_intdigest(b"run", 5) & ~7 | 5
#: What the hash of a word is multiplied with at each place of a shingle.
PLACE_MIXERS = [np.uint64(xxhash.xxh64_intdigest(bytes([i]), 5) | 1) for i in range(SHINGLE_WORDS)]


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five words, lower-cased, in order."""
    words = text.lower().encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for i, mixer in enumerate(PLACE_MIXERS):
        found += hashes[i : i + len(found)] * mixer
    return found


def _run_extremes(values: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = extreme(values[: len(values) - step], values[step:])
        span += step
    return values


def compact_windows(hashes: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """All (left, smallest, right) that hold at least ``width`` hashes, both ends included.

    These are the nodes of the Cartesian tree with that many hashes below them. Of equal
    hashes the first is the smaller one.
    """
    n = len(hashes)
    if n < width:
        return []
    # A node has ``width`` hashes below it exactly if it is the minimum of a run of that width.
    low = np.pad(_run_extremes(hashes, width, np.minimum), width - 1)
    places = np.flatnonzero(_run_extremes(low, width, np.maximum) == hashes)
    found, open_nodes = [], []  # (left, place, hash)
    for place, value in zip(places.tolist(), hashes[places].tolist()):
        left = open_nodes[-1][1] + 1 if open_nodes else 0
        while open_nodes and open_nodes[-1][2] > value:
            left, node, _ = open_nodes.pop()
            found.append((left, node, place - 1))
        open_nodes.append((left, place, value))
    found += [(left, node, n - 1) for left, node, _ in open_nodes]
    return [w for w in found if w[2] - w[0] + 1 >= width]


def _mixed(own: np.ndarray) -> np.ndarray:
    """The shingles under the hash function that picks signatures."""
    mixed = own * SIGNATURE_MIXER
    return mixed ^ mixed >> np.uint64(32)


def common_run(width: int, similarity: float) -> int:
    """Shingles in a row that two similar passages have in common at least.

    Each change parts the common shingles once more, and costs all shingles over its border.
    """
    least = width
    for n in range(width, 4 * width):
        common = math.ceil(2 * n * similarity / (1 + similarity) - 1e-9)
        least = min(least, -(-common // ((n - common) // (SHINGLE_WORDS - 1) + 1)))
    return least


def _signatures(texts: DataFrame, run: int) -> DataFrame:
    """The signatures of each text's compact windows, each once."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in steps_of(batch["text"]):
                found = [np.empty(0, np.uint64)]
                for text in batch["text"].slice(start, end - start).to_pylist():
                    own = _mixed(shingles(text))
                    found.append(np.unique(own[[at for _, at, _ in compact_windows(own, run)]]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["signature"])

    return texts.select("text").mapInArrow(signatures, "signature long")


def _common_segments(common: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """The maximal segments in which enough of the shingles are common, as (start, end)."""
    borders = np.flatnonzero(np.diff(common, prepend=~common[:1], append=~common[-1:]))
    # Equal neighbours always lie in one segment, so each run of them is scored as a whole.
    scores = np.diff(borders) * np.where(common[borders[:-1]], 1.0, -similarity / (1 - similarity))
    return [(int(borders[start]), int(borders[end])) for start, end, _ in passages(scores)]


def _joined(places: np.ndarray, width: int, similarity: float) -> np.ndarray:
    """Spans from the start of one common segment to the end of the same or a later one, as rows (start, end, common).

    ``places`` are those of the common shingles, in order. A similar span of more than
    four widths has a shorter one in it, so longer ones are left out.
    """
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    first, last = np.append(0, breaks), np.append(breaks, len(places))  # of each segment, in places
    starts, ends = places[first], places[last - 1] + 1
    own = np.arange(len(starts))
    n = np.maximum(np.searchsorted(ends, starts + 4 * width, "right") - own, 1)
    i = np.repeat(own, n)
    j = i + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
    spans = np.stack([starts[i], ends[j], last[j] - first[i]], 1)
    length = np.maximum(spans[:, 1] - spans[:, 0], width)
    return spans[(spans[:, 2] >= similarity * length) & (spans[:, 2] * (1 + similarity) >= similarity * (length + width))]


def _repeats(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many values before each place, and before the end, occur more than once. ``order`` sorts the values."""
    same = values[order[1:]] == values[order[:-1]]
    repeated = np.zeros(len(values) + 1, np.int64)
    repeated[order[1:][same] + 1] = repeated[order[:-1][same] + 1] = 1
    return np.cumsum(repeated)


def shared_segments(a: np.ndarray, b: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """Segments of ``a``, as (start, end), that are similar to a segment of ``b``.

    Both segments have ``width`` shingles or more. Where the common part is shorter, its
    neighbours fill it up and count as different.
    """
    if min(len(a), len(b)) < width:
        return []
    order = np.argsort(b, kind="stable")
    ordered = b[order]
    place = np.searchsorted(ordered, a)
    common = ordered[np.minimum(place, len(b) - 1)] == a
    if common.sum() * (1 + similarity) < 2 * width * similarity:
        return []
    place = order[np.minimum(place, len(b) - 1)]
    repeats, other_repeats = _repeats(a, np.argsort(a, kind="stable")), _repeats(b, order)

    def straight(start: int, end: int) -> bool:
        """Whether the segment is similar to what lies between the places of its ends in ``b``. Repeated shingles need a closer look."""
        left, right = place[start], place[end - 1] + 1
        if right <= left or repeats[end] > repeats[start] or other_repeats[right] > other_repeats[left]:
            return False
        there = place[start:end]
        both = np.count_nonzero(common[start:end] & (there >= left) & (there < right))
        return both >= similarity * (max(end - start, width) + max(right - left, width) - both)

    places = np.flatnonzero(common)
    there = place[places]
    # Common shingles less those between them in ``b``, up to each place; steps back and repeated shingles are counted apart.
    gain = np.arange(len(there)) * (1 + similarity) - similarity * there
    unclear = np.cumsum(np.diff(repeats)[places] + np.diff(other_repeats)[there] + (np.diff(there, prepend=-1) < 0))

    def apart(start: int, end: int) -> bool:
        """Whether the segment is surely similar to none of ``b``, as too many other shingles lie between the common ones."""
        first, last = np.searchsorted(places, (start, end))
        if unclear[last - 1] > (unclear[first - 1] if first else 0):
            return False
        own = gain[first:last]
        return own.max() - own.min() + 1 < similarity * max(end - start, width) - 1e-6

    found = []
    for start, end in _common_segments(common, similarity):
        if end - start >= width and straight(start, end):
            found.append((start, end))
        elif end - start >= width and not apart(start, end):
            own = np.unique(a[start:end])
            there = [s for s in _common_segments(np.isin(b, own), similarity) if s[1] - s[0] >= width * similarity]
            other = [np.unique(b[s:e]) for s, e in there]
            if any(len(np.intersect1d(own, o)) >= similarity * len(np.union1d(own, o)) for o in other):
                found.append((start, end))
    spans = _joined(places, width, similarity)
    for start, end, _ in spans[np.argsort(spans[:, 0] - spans[:, 1], kind="stable")].tolist():
        if any(s <= start and end <= e for s, e in found):
            continue
        size = max(end - start, width)
        if straight(start, end):
            start = max(0, min(start - (size - end + start) // 2, len(a) - size))
            found.append((start, max(end, start + size)))
            continue
        if apart(start, end):
            continue
        own = np.unique(a[start:end])
        low, high = np.searchsorted(ordered, own), np.searchsorted(ordered, own, "right")
        n = high - low
        there = np.sort(order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        others = _joined(there, width, similarity)
        if not len(others):
            continue
        left, right, _ = others[np.argmax(others[:, 2] / (size + np.maximum(others[:, 1] - others[:, 0], width) - others[:, 2]))].tolist()
        other = np.unique(b[left:right])
        both = len(np.intersect1d(own, other))
        filled = size - (end - start) + max(width - (right - left), 0)
        if both >= similarity * (len(own) + len(other) - both + filled):
            start = max(0, min(start - (size - end + start) // 2, len(a) - size))
            found.append((start, max(end, start + size)))
    return sorted(set(found))


def _hinted(table: DataFrame) -> DataFrame:
    """The table, to be broadcast if it proves to be small."""
    return F.broadcast(table) if fits_broadcast(table) else table


def _between_classes(runs: DataFrame, classes: DataFrame, run: int) -> DataFrame:
    """All pairs of documents in different classes that have a run in common, with the places of these runs.

    Runs meet class by class, so the members of a large class are never paired with each other.
    """
    placed = runs.join(_hinted(classes), "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    several = placed.groupBy("run").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high").select("run").checkpoint()
    placed = placed.join(_hinted(several), "run").checkpoint()
    present = placed.select("run", "class_id").distinct()
    apart = present.join(present.withColumnRenamed("class_id", "other_class"), "run").where("class_id > other_class")
    there = placed.selectExpr("run", "class_id as other_class", "id as other", "at as o_at")
    met = apart.join(placed, ["run", "class_id"]).join(there, ["run", "other_class"])
    return met.groupBy("id", "other").agg(
        F.min("at").alias("left"),
        (F.max("at") + run - 1).alias("right"),
        F.min("o_at").alias("other_left"),
        (F.max("o_at") + run - 1).alias("other_right"),
    )


def run_hashes(own: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` shingles."""
    powers = np.cumprod(np.full(len(own), RUN_MIXER, np.uint64))
    sums = np.pad(np.cumsum(own * powers), (1, 0))
    inverse = np.cumprod(np.full(max(len(own) - width + 1, 0), pow(RUN_MIXER, -1, 1 << 64), np.uint64))
    return (sums[width:] - sums[:-width]) * inverse


def _map_of_repeated(signatures: DataFrame) -> np.ndarray:
    """A bit for each signature that more than one text has. Its size doesn't depend on the data."""
    repeated = signatures.groupBy("signature").count().where("count > 1")
    bit = F.col("signature").bitwiseAND(F.lit(MAP_BITS - 1))
    blocks = repeated.groupBy(F.shiftright(bit, 15).alias("block")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(_BLOCK_BITS - 1))).alias("bits"))
    found = np.zeros((MAP_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for row in blocks.collect():
        found[row.block] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _runs(text: Column, widths: list[int], run: int, repeated: np.ndarray | None = None) -> Column:
    """The runs of so many shingles, each at its first place.

    With a map of signatures, only those that may stand in other texts too: the signature
    of every ``run`` shingles in them is repeated.
    """

    @F.arrow_udf("array<struct<run: long, at: int, width: int>>")
    def runs(texts: pa.Array) -> pa.Array:
        ends, hashes, places, sizes = [0], [np.empty(0, np.uint64)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
        for text in texts.to_pylist():
            own, end = shingles(text or ""), ends[-1]
            known = np.ones(max(len(own) - run + 1, 0), np.uint8)
            if len(known) and repeated is not None:
                bit = _run_extremes(_mixed(own), run, np.minimum) & np.uint64(MAP_BITS - 1)
                known = repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
            for width in widths if known.any() else []:
                at = np.flatnonzero(_run_extremes(known, width - run + 1, np.minimum)) if len(own) >= width else known[:0]
                if len(at):
                    found, first = np.unique(run_hashes(own, width)[at], return_index=True)
                    hashes.append(found)
                    places.append(at[first].astype(np.int32))
                    sizes.append(np.full(len(found), width, np.int32))
                    end += len(found)
            ends.append(end)
        rows = [np.concatenate(hashes).view(np.int64), np.concatenate(places), np.concatenate(sizes)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([*map(pa.array, rows)], ["run", "at", "width"]))

    return runs(text)


def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run that other documents have too, with the first one of them or, for that one, the next.

    The runs come sorted by hash and id, and a document has each only once. The first and
    the last run of the partition are passed on, as their hash may go on in the next one.
    """

    def border(row: pa.Table) -> pa.Table:
        return pa.table({"id": row["id"], "other": pa.nulls(1, row["id"].type), "at": row["at"], "border": row["run"]})

    def matches(rows: pa.Table, start: int, end: int) -> tuple[pa.Table, int]:
        runs, place = rows["run"].to_numpy(), np.arange(len(rows))
        same = runs[1:] == runs[:-1]
        again, goes_on = np.append(False, same), np.append(same, False)
        first = np.maximum.accumulate(np.where(again, 0, place))
        own = place[start:end][(again | goes_on)[start:end]]
        other = np.where(again, first, place + 1)[own]
        found = {"id": rows["id"].take(pa.array(own)), "other": rows["id"].take(pa.array(other)), "at": rows["at"].take(pa.array(own))}
        return pa.table(found | {"border": pa.nulls(len(own), pa.int64())}), int(first[-1])

    held = None  # the last run, whose next one is not known yet, after the first one like it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, start = pa.Table.from_batches([batch]), 0
        if held is None:
            yield from border(rows.slice(0, 1)).to_batches()
        else:
            rows, start = pa.concat_tables([held, rows]).combine_chunks(), len(held) - 1
        last = len(rows) - 1
        found, first = matches(rows, start, last)
        yield from found.to_batches()
        held = rows.take(pa.array([first, last] if first < last else [last]))
    if held is not None:
        yield from matches(held, len(held) - 1, len(held))[0].to_batches()
        yield from border(held.slice(len(held) - 1)).to_batches()


def _matched(runs: DataFrame) -> DataFrame:
    """All documents with a run that another one has: ``(id, others, at)``. A document may have several rows."""
    order, kind = ["run", "id"], runs.schema["id"].dataType.simpleString()
    # With a given number of partitions none are merged or split later on, so a run's parts stay neighbours.
    dealt = runs.repartitionByRange(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    matched = dealt.mapInArrow(match, f"id {kind}, other {kind}, at int, border long")
    found = matched.groupBy("id", "border").agg(F.collect_set("other").alias("others"), F.collect_list("at").alias("at")).checkpoint()
    group = Window.partitionBy("border").orderBy("id")
    near = F.coalesce(F.lag("id").over(group), F.lead("id").over(group))
    across = found.where("border is not null").withColumn("near", near).where("near is not null").select("id", F.array("near").alias("others"), "at")
    return found.where("border is null").select("id", "others", "at").unionByName(across)


def _exact_passages(matched: DataFrame, width: int) -> DataFrame:
    """The spans of all runs of ``width`` shingles that were matched: ``(id, others, spans)``."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def spans(places: pa.Array) -> pa.Array:
        rows = []
        for at in places:
            at = np.unique(at.values.to_numpy())
            breaks = np.flatnonzero(np.diff(at) > 1)
            starts, ends = at[np.append(0, breaks + 1)], at[np.append(breaks, -1)] + width + SHINGLE_WORDS - 1
            rows.append([{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())])
        return pa.array(rows, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))

    merged = matched.groupBy("id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("others", "at")))
    return merged.select("id", F.array_distinct("others").alias("others"), spans("at").alias("spans")).checkpoint()


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Documents that share a passage of ``least_words`` words or more: ``(id, class_id, spans)``.

    ``class_id`` is the smallest id that shared passages lead to. ``spans`` are the
    passages as (start, end) in words, end exclusive; it is null where only near passages
    were found, and from other documents only. A passage that a document repeats is given at its first
    place. Documents without a shared passage have no row, nor have rows with a null id or
    text. All exact passages are found. For near ones, each document is compared with the
    first one that has the same run. These links make most classes. Then all documents that
    share a run but no class are compared around it, so no link depends on the order.
    """
    width = least_words - SHINGLE_WORDS + 1
    run = common_run(width, similarity)
    spark = docs.sparkSession
    known = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = known.withColumn("digest", F.xxhash64("text"))
    copied = known.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last").drop("last").checkpoint()
    copies = known.select("id", "digest").join(_hinted(copied), "digest").where("id <> first").distinct().checkpoint()
    texts = known.join(_hinted(copies.select("id", "digest")), ["id", "digest"], "left_anti")
    small_batches = "spark.sql.execution.arrow.maxRecordsPerBatch", "500"  # rows hold whole texts
    folder = new_work_dir(spark, "passages")
    with session_setting(spark, *small_batches):
        repeated = _map_of_repeated(_signatures(texts, run))
        texts.select("id", F.explode(_runs(F.col("text"), [width, run], run, repeated)).alias("r")).select("id", "r.*").write.parquet(folder)
    runs = spark.read.parquet(folder)
    long_runs, runs = (runs.where(F.col("width") == n).drop("width") for n in (width, run))
    around = 2 * width - run  # a longer similar passage has a shorter one in it

    def cuts(texts: pa.Array, lefts: pa.Array, rights: pa.Array) -> Iterator[np.ndarray]:
        last, own = None, np.empty(0, np.uint64)
        for text, a, b in zip(texts, lefts.to_pylist(), rights.to_pylist()):
            if (text := text.as_py()) != last:  # a document's pairs follow each other
                last, own = text, shingles(text)
            yield own[max(a - around, 0) : b + 1 + around]

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.array([own.tobytes() for own in cuts(texts, lefts, rights)], pa.binary())

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def compare(texts: pa.Array, lefts: pa.Array, rights: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for own, left, b in zip(cuts(texts, lefts, rights), lefts.to_pylist(), others):
            left = max(left - around, 0)
            found = shared_segments(own, np.frombuffer(b.as_py(), np.uint64), width, similarity)
            rows.append([{"start": left + s, "end": left + e + SHINGLE_WORDS - 1} for s, e in found])
        return pa.array(rows, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))

    def verify(unsure: DataFrame) -> DataFrame:
        unsure = unsure.checkpoint()
        here, there = (texts.join(_hinted(unsure.select(F.col(c).alias("id")).distinct()), "id", "left_semi").select("id", "text") for c in ("id", "other"))
        others = unsure.join(there.withColumnRenamed("id", "other"), "other").select(
            "id", "other", "left", "right", cut("text", "other_left", "other_right").alias("there")
        )
        compared = others.join(here, "id").select("id", "other", compare("text", "left", "right", "there").alias("spans"))
        with session_setting(spark, *small_batches):
            return compared.checkpoint().where(F.size("spans") > 0)

    def classes_of(links: DataFrame) -> DataFrame:
        return connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("class_id"))

    # A text with copies is a passage as a whole.
    whole = texts.join(_hinted(copied.withColumnRenamed("first", "id")), ["id", "digest"], "left_semi")
    whole = whole.select("id", F.array("id").alias("others"), _runs(F.col("text"), [width], run)["at"].alias("at")).checkpoint().where(F.size("at") > 0)
    exact = _exact_passages(_matched(long_runs).unionByName(whole), width)
    everywhere = {"left": F.lit(0), "right": F.lit(1 << 30), "other_left": F.lit(0), "other_right": F.lit(1 << 30)}
    pairs = _matched(runs).select("id", F.explode("others").alias("other")).where("id <> other").distinct().withColumns(everywhere)
    verified = verify(pairs)
    links = verified.select("id", "other").unionByName(exact.select("id", F.explode("others").alias("other")))
    links = links.unionByName(copies.join(whole.select(F.col("id").alias("first")), "first").select("id", F.col("first").alias("other")))
    classes = classes_of(links)
    rest = verify(_between_classes(runs, classes, run))
    if not rest.isEmpty():
        classes = classes_of(classes.select("id", F.col("class_id").alias("other")).unionByName(rest.select("id", "other")))
    spans = verified.select("id", "spans").unionByName(rest.select("id", "spans")).unionByName(exact.select("id", "spans"))
    spans = spans.unionByName(copies.join(exact.withColumnRenamed("id", "first"), "first").select("id", "spans"))
    spans = spans.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    return classes.join(spans, "id", "left").withColumnRenamed("id", id_col)
