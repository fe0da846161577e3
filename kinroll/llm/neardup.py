"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of five-word shingles.  Hashed darts are thrown into
the region of each element, as wide as its weight and as high as needed for
about the same number of darts per document.  The earliest dart of each of the
signature's coordinates is kept: two documents keep the same one with a
probability equal to their weighted Jaccard similarity.  Documents that agree on a
whole band of coordinates are candidates, and those are compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinroll.llm.common import map_batches, read_table, staged, texts
from kinroll.llm.hashing import BASE, WindowHashes, mix, word_hashes
from kinroll.operators.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, a pair shares none of 24 bands of 5 with a chance of 1 in 14,000.
BANDS = 24
BAND_ROWS = 5
# Slack for sums of rounded products; true differences are larger.
ROUNDING = 0.001
COORDINATES = BANDS * BAND_ROWS
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
# Chance of at most 0, 1, 2, ... darts in a cell of area one.
DART_COUNTS = np.cumsum([np.exp(-1.0) / f for f in np.cumprod([1.0, *range(1, 13)])])


def weighted_shingles(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The elements of each text's weighted set, and the text each belongs to.

    The n-th occurrence of a shingle in a text is an element of its own, so plain set
    similarity of elements is the weighted one of shingles.  A text of fewer than
    five words is one shingle; one without words has none.
    """
    words, first = word_hashes(encoded)
    count = np.diff(first)
    size = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, count > 0)
    text = np.repeat(np.arange(len(encoded)), size)
    start = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + first[text]
    shingle = WindowHashes(words).of(start, np.minimum(start + SHINGLE_WORDS, first[text + 1]))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.arange(len(text))
    repeat = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return mix(shingle + repeat.astype(np.uint64) * BASE), text


def signatures(elements: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """One row of ``COORDINATES`` kept darts per text; 0 where no dart fell."""
    weight = np.bincount(text, minlength=count)
    height = DARTS / np.maximum(1, weight)
    # Each element's region consists of cells of area one; the last is cut at the height.
    cells = np.ceil(height).astype(int)[text]
    owner = np.repeat(text, cells)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mix(np.repeat(elements, cells) ^ mix(level.astype(np.uint64) + np.uint64(1)))
    darts = np.searchsorted(DART_COUNTS, (cell >> np.uint64(11)) * 2.0 ** -53)
    owner, level, cell = (np.repeat(a, darts) for a in (owner, level, cell))
    number = np.arange(len(owner)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(cell + (number.astype(np.uint64) + np.uint64(1)) * BASE)
    when = level + (dart >> np.uint64(32)) * 2.0 ** -32
    inside = when < height[owner]
    owner, dart, when = owner[inside], dart[inside], when[inside]
    slot = owner * COORDINATES + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % COORDINATES
    # Sorting slot and time as one number puts the earliest dart of each slot first.
    key = np.sort((slot.astype(np.uint64) << np.uint64(37)) | (when * 2.0 ** 26).astype(np.uint64))
    slot = (key >> np.uint64(37)).astype(np.int64)
    earliest = np.ones(len(slot), bool)
    earliest[1:] = slot[1:] != slot[:-1]
    kept = np.zeros(count * COORDINATES, np.uint64)
    kept[slot[earliest]] = (key[earliest] & np.uint64((1 << 37) - 1)) + np.uint64(1)
    return kept.reshape(count, COORDINATES)


def band_keys(kept: np.ndarray, text_keys: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band.  A band with an empty coordinate matches nothing else."""
    parts = kept.reshape(len(kept), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * BASE, parts.shape[:2])
    for row in range(BAND_ROWS):
        key = mix(key ^ parts[:, :, row]) * BASE
    lone = mix(text_keys[:, None] + np.arange(BANDS, dtype=np.uint64))
    return np.where((parts == 0).any(2), lone, key)


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (a digest of the words in turn), ``size`` of its weighted set
    and the keys of its ``bands``.

    A text without words has no bands and a digest of its own: it is like no other.
    """
    def run(batch: pa.RecordBatch) -> dict:
        encoded = [t.encode("utf-8", "replace") for t in batch["text"].to_pylist()]
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        elements, text = weighted_shingles(encoded)
        size = np.bincount(text, minlength=len(encoded))
        keys = band_keys(signatures(elements, text, len(encoded)), mix(ids.astype(np.uint64)))
        words = [b" ".join(t.split()) or b" %d" % i for t, i in zip(encoded, ids)]
        return {"doc_id": batch["doc_id"], "content": [hashlib.blake2b(w, digest_size=16).digest() for w in words],
                "size": size, "bands": [k if n else [] for k, n in zip(keys.view(np.int64), size)]}

    return map_batches(texts(docs), "doc_id long, content binary, size long, bands array<long>", run)


def with_elements(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the elements of its weighted set."""
    def run(batch: pa.RecordBatch) -> dict:
        elements, text = weighted_shingles([t.encode("utf-8", "replace") for t in batch["text"].to_pylist()])
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
        return {"doc_id": batch["doc_id"], "elements": pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(elements.view(np.int64)))}

    return map_batches(texts(docs), "doc_id long, elements array<long>", run)


def shared_buckets(keyed: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``size`` of the texts that share a bucket with another, and its size ``n``."""
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return staged(keyed.join(shared, "bucket"), "buckets")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each text and the leader of every bucket it is in.

    The leader is the text that shares most buckets with others.  So a bucket of
    thousands of copies gives as many pairs, not their square.
    """
    weighed = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id")
    leaders = weighed.groupBy("bucket").agg(F.max(F.struct(
        "weight", (-F.col("doc_id")).alias("negative"), "size")).alias("leader")).select(
        "bucket", (-F.col("leader.negative")).alias("leader"), F.col("leader.size").alias("leader_size"))
    # Sets of too different sizes cannot be alike.
    return members.join(leaders, "bucket").where((F.col("doc_id") != F.col("leader")) & (
        F.least("size", "leader_size") >= SIMILARITY * F.greatest("size", "leader_size"))).select(
        F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()


def alike(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are at least ``SIMILARITY`` alike."""
    one, other = (elements.select(F.col("doc_id").alias(c), F.col("elements").alias(f"{c}_set")) for c in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(one, "a").join(other, "b").where(
        both >= SIMILARITY * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")


def open_texts(members: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` and ``group`` of the texts that share a bucket with one of another group.

    A group is what ``links`` connect; a text without links is a group of its own.
    """
    grouped = members.join(components(links), F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("group"))
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(mixed, "bucket", "left_semi").select("doc_id", "size", "group").distinct()


def pairs_across(apart: DataFrame, elements: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of texts of different groups, with all that can be ``SIMILARITY`` alike.

    All elements have one order: first those that a single group holds, then the others
    from rare to common.  Two texts share nothing before the first element they have in
    common, so enough elements must follow it in both, and more in the smaller text.
    What many texts have in common comes late: it leaves enough in the smaller one only
    where that text consists of little else.
    """
    held = staged(apart.join(elements, "doc_id").select(
        "doc_id", "size", "group", F.explode("elements").alias("element")), "held")
    across = held.groupBy("element").agg(F.count("*").alias("n"), F.min("group").alias("low"),
                                         F.max("group").alias("high")).where("low < high").select("element", "n")
    from_end = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("element"))
    early = staged(held.join(across, "element").withColumn("rest", F.row_number().over(from_end)).where(
        F.col("rest") >= SIMILARITY * F.col("size") - ROUNDING).drop("n"), "early")
    one, other = (early.select("element", *[F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "size", "group", "rest")])
                  for side in "ab")
    enough = lambda size: SIMILARITY / (1 + SIMILARITY) * size - ROUNDING
    return one.where(F.col("a_rest") >= enough(2 * F.col("a_size"))).join(other, "element").where(
        (F.struct("a_size", "a_doc_id") < F.struct("b_size", "b_doc_id")) & (F.col("a_group") != F.col("b_group"))
        & (F.least("a_rest", "b_rest") >= enough(F.col("a_size") + F.col("b_size")))
    ).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct()


def similar_pairs(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different texts that are at least ``SIMILARITY`` alike, enough of
    them to connect all texts that such pairs within the buckets connect.

    Texts are first compared with the leader of each of their buckets, which joins large
    groups of copies.  Then the texts of a bucket that are still in different
    groups are compared with each other.
    """
    members = shared_buckets(distinct.select("doc_id", "size", F.explode("bands").alias("bucket")))
    # Written out, the list of ids has a known size: where it is small, it goes to the texts and not they to it.
    compared = staged(members.select("doc_id").distinct(), "compared")
    elements = staged(with_elements(docs.join(compared, "doc_id", "left_semi")), "elements")
    led = staged(alike(leader_pairs(members), elements), "links")
    across = staged(pairs_across(open_texts(members, led), elements), "pairs")
    return led.union(alike(across, elements))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among all documents linked to it.

    Documents with the same words are one text; different texts are linked at a
    similarity of 0.8 or more of their five-word shingles, directly or in a chain.
    Documents without words are in classes of their own.
    """
    all_signed = staged(signed(docs), "signed")
    firsts = all_signed.groupBy("content").agg(F.min("doc_id").alias("first"))
    distinct = all_signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = components(similar_pairs(docs, distinct))
    return all_signed.select("doc_id", "content").join(firsts, "content").join(
        groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
