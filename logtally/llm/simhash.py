"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``max_distance`` bits of each other always have a common
variant within half that distance of both, and two that share such a variant are never
further apart. So every fingerprint emits its ball of variants, and the fingerprints
that meet at a variant are linked in a chain: exact links without any list of pairs.

The variants are not sent one by one. The 64 bits are dealt to a few groups, and the
parities of the groups name a variant's bucket. A variant changes few bits, so it stays in
one of the few buckets whose parities differ as little, and a fingerprint is sent once to
each of these. A bucket's task works out which variants fall there. More fingerprints get
more groups: 12 groups make 4,096 buckets, of which each fingerprint reaches 79.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.components import connected_components
from logtally.session import shared_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Variants that one step of a bucket's task holds in memory.
STEP_VARIANTS = 4_000_000
#: Fingerprints that a bucket gets on average, at most.
BUCKET_PRINTS = 500_000
LEAST_PARITIES = 6


def fingerprint_of(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text's word shingles; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle, len(ends)) - 1 :]
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), 65536):  # keeps the table of bits small for long texts
        part = last[at : at + 65536]
        hashes = np.fromiter([digest(joined[a : b - 1], 42) for a, b in zip(starts[at:], part)], "<u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long. A null text has no words."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in texts]
        return pa.array(np.array(found, "<u8").view("<i8"))

    return simhash(text)


def _parity_codes(parities: int) -> np.ndarray:
    """For each of the 64 positions, the parity that it belongs to, as a bit."""
    return np.uint64(1) << np.arange(64, dtype=np.uint64) % np.uint64(parities)


def _step_codes(bits: int) -> np.ndarray:
    """For each of the 64 positions, what it adds to the linear hash that names a step."""
    return np.array([xxhash.xxh64_intdigest(bytes([i]), 1) & ((1 << bits) - 1) for i in range(64)], np.uint64)


def _linear_hash(prints: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(prints), np.uint64)
    for i, code in enumerate(codes):
        total ^= (prints >> np.uint64(i) & np.uint64(1)) * code
    return total


@cache
def _masks(radius: int) -> np.ndarray:
    """All 64-bit words with at most ``radius`` bits set."""
    return np.array([sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(64), n)], np.uint64)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest reachable index for each of ``n`` nodes under the links a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for ends in (a, b):
            np.minimum.at(root, root[ends], low)
            np.minimum.at(root, ends, low)
        root = root[root]
        if (root == before).all():
            return root


def links_in_bucket(prints: np.ndarray, bucket: int, parities: int, max_distance: int, step_variants: int = STEP_VARIANTS) -> np.ndarray:
    """Links (fingerprint, smaller fingerprint) that the variants of one bucket prove.

    ``prints`` are distinct. The variants are worked through in steps of about ``step_variants``.
    """
    prints = np.sort(prints)
    masks = _masks(max_distance // 2)
    codes = _parity_codes(parities)
    own, moves = _linear_hash(prints, codes), _linear_hash(masks, codes)
    total = int(np.bincount(moves.astype(np.int64), minlength=1 << parities)[(own ^ np.uint64(bucket)).astype(np.int64)].sum())
    bits = max(0, -(-total // step_variants) - 1).bit_length()
    codes = _step_codes(bits)
    # Fingerprints lie together by the parities they must change, then by their part in the steps.
    names = (own ^ np.uint64(bucket)) << np.uint64(bits) | _linear_hash(prints, codes)
    order = np.argsort(names, kind="stable")
    grouped, names = prints[order], names[order]
    places = moves << np.uint64(bits) | _linear_hash(masks, codes)
    root = np.arange(len(prints))
    for step in range(1 << bits):
        wanted = places ^ np.uint64(step)
        first, last = np.searchsorted(names, wanted), np.searchsorted(names, wanted, "right")
        full = last > first
        spans = list(zip(masks[full], first[full].tolist(), last[full].tolist()))
        if not spans:
            continue
        variants = np.concatenate([grouped[i:j] ^ mask for mask, i, j in spans])
        owners = np.concatenate([order[i:j] for _, i, j in spans])
        rank = np.argsort(variants)
        variants, owners = variants[rank], owners[rank]
        met = np.flatnonzero(variants[1:] == variants[:-1])
        a, b = owners[met], owners[met + 1]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        a, b = a[near], b[near]
        if len(a):
            root = _roots(np.concatenate([a, np.arange(len(prints))]), np.concatenate([b, root]), len(prints))
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack([prints[moved], prints[root[moved]]])


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_prints: int = BUCKET_PRINTS) -> DataFrame:
    """Links between the distinct fingerprints in the first column: ``(a, b)``.

    They connect exactly the fingerprints that a chain of steps of at most
    ``max_distance`` bits connects, but aren't all pairs. The number of buckets follows
    the number of fingerprints, so that a bucket gets about ``bucket_prints`` of them; it
    has no influence on what is found.
    """
    if max_distance % 2 or max_distance < 2:
        raise ValueError("max_distance must be even and positive: a ball has half its radius")
    name, total, parities = prints.columns[0], prints.count(), LEAST_PARITIES
    while total * len(moves := _moves(max_distance, parities)) > bucket_prints << parities and parities < 30:
        parities += 1
    own = F.lit(0)
    for parity in range(parities):
        mask = sum(1 << i for i in range(parity, 64, parities))
        ones = F.bit_count(F.col(name).bitwiseAND(F.lit(mask - (mask >> 63 << 64))))
        own = own.bitwiseOR(F.shiftleft(ones.bitwiseAND(F.lit(1)), parity))

    def link(group: pa.Table) -> pa.Table:
        found = links_in_bucket(group.column(name).to_numpy().view(np.uint64), group.column("bucket")[0].as_py(), parities, max_distance)
        a, b = found.view(np.int64)
        return pa.table({"a": a, "b": b})

    return (
        prints.select(name, own.alias("own"))
        .select(name, F.explode(F.transform(F.lit(moves), lambda move: F.col("own").bitwiseXOR(move))).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(link, "a long, b long")
    )


def _moves(max_distance: int, parities: int) -> list[int]:
    """What the variants of a fingerprint change in the name of its bucket."""
    return np.unique(_linear_hash(_masks(max_distance // 2), _parity_codes(parities))).tolist()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` bits
    reach. Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated. A null id is returned with its component, which is
    null only if none of its documents has an id. An empty table gives an empty result.
    """
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print"))
    marked = _kept(marked)
    prints = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    prints = _kept(prints)
    roots = connected_components(fingerprint_links(prints.select("print"), max_distance))
    grouped = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "root").select("print", "component_id")
    return marked.join(classes, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id.

    Rows with a null id come last. Rows with equal ids are told apart by a hash of their
    texts; of rows that agree in both, one stays.
    """
    missing = F.col(id_col).isNull()
    key = F.struct(missing.alias("missing"), F.col(id_col).alias("id"), F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("digest"))
    keyed = docs.withColumn("_key", key)
    first = near_duplicates(keyed, "_key", text_col, shingle, max_distance).where(F.col("_key") == F.col("component_id")).select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def _kept(small: DataFrame) -> DataFrame:
    """Checkpoint ids and fingerprints, so that later steps don't read the texts again."""
    shared_root(small.sparkSession)
    return small.checkpoint()
