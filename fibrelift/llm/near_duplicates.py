"""MinHash near-duplicates: one-permutation hashing, banded buckets and star-shaped candidates.

A document is the set of its five-word shingles. One hash of each shingle gives both its bin and its value
there; the smallest value of each bin is the signature. An empty bin borrows from a random full one
(optimal densification), so short texts have whole signatures too. Sets that agree on all bins of some band
share a bucket.

1. Equal sets become one, so exact copies cost nothing further.
2. In each bucket, every set is compared with one centre: the member that shares most buckets with others.
   A bucket of n sets gives n - 1 candidates. All links are confirmed on the full sets.
3. A bucket whose members are still in different components may hide a link between two of them that the
   centre has not. Its members are compared inside tasks, a block of bounded size against another, and only
   links between different components come out.

A lower threshold takes more bands, so two sets at the threshold always share no bucket with a probability below
one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.components import connected_components
from fibrelift.llm.frames import read_table, with_results, written
from fibrelift.llm.word_hashes import SPACED, WordHasher, mixed, row_runs

SHINGLE = 5
#: Sets are linked if 100 x intersection >= percent x union; this is the usual percentage.
PERCENT = 85
BAND_BINS = 6
#: How likely two sets at the threshold may be to share no bucket.
MISSED = 3e-7
#: Sets, and shingles in them, that a task compares with as many others.
BLOCK_SETS, BLOCK_SHINGLES = 2000, 2_000_000

_U = np.uint64
_WORDS = WordHasher(SPACED)
_FACTORS = mixed(np.arange(1, BAND_BINS + 1, dtype=_U)) | _U(1)


def band_count(percent: int) -> int:
    """The fewest bands that miss a pair at the threshold no more often than ``MISSED``."""
    same = (percent / 100) ** BAND_BINS
    return math.ceil(math.log(MISSED) / math.log1p(-same)) if same < 1 else 1


@cache
def _asked(bins: int) -> np.ndarray:
    """Column i: the bins that an empty bin i asks, in a random order of its own."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(bins)[:, None], (1, bins)), axis=0)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order. A text of fewer words is one shingle; NULL has none."""
    words = _WORDS(texts)
    hashes = words.hashes
    n = max(0, len(hashes) - SHINGLE + 1)
    shingles = mixed(sum(hashes[k:k + n] * _FACTORS[k] for k in range(SHINGLE)))
    for first, last in zip(words.first, words.first[1:]):
        if last - first >= SHINGLE:
            yield np.unique(shingles[first:last - SHINGLE + 1])
        elif last > first:
            few = hashes[first:last]
            yield mixed((few * _FACTORS[:len(few)]).sum(keepdims=True) + _U(len(few)))
        else:
            yield hashes[:0]



def band_keys(shingles: np.ndarray, n_bands: int) -> np.ndarray:
    """The buckets of a set that is not empty, one for each band."""
    n_bins = n_bands * BAND_BINS
    bins = ((shingles >> _U(32)) * _U(n_bins) >> _U(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # the set is sorted, so a bin's first value is its smallest
    signature, full = np.zeros(n_bins, dtype=_U), np.zeros(n_bins, dtype=bool)
    signature[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _asked(n_bins)
        near = full[order[:16, empty]]
        asked = near if near.any(axis=0).all() else full[order[:, empty]]
        signature[empty] = signature[order[asked.argmax(axis=0), empty]]
    bands = (signature.reshape(n_bands, BAND_BINS) * _FACTORS).sum(axis=1, dtype=_U)
    return mixed(bands + np.arange(n_bands, dtype=_U)).astype(np.int64)


def _set_id(shingles: np.ndarray) -> bytes | None:
    """128 bits that tell sets apart: two sums of differently mixed hashes."""
    if not len(shingles):
        return None
    return np.array([mixed(shingles).sum(dtype=_U), mixed(shingles ^ _FACTORS[0]).sum(dtype=_U)]).tobytes()


def _signatures(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_runs(batch["text"]):
            part = batch.slice(a, b - a)
            sets = list(shingle_sets(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.binary()),
                 pa.array([band_keys(s, n_bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["id", "text_key", "n_shingles", "set_id", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_runs(batch["text"]):
            sets = list(shingle_sets(batch["text"].slice(a, b - a)))
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.binary()), pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             names=["set_id", "shingles"])


def _linked(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def _star_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (u, v) between the sets of each bucket and its centre."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    degrees = members.join(sizes, "key").groupBy("set_id").agg(F.sum("size").alias("degree"))
    centres = members.join(degrees, "set_id").groupBy("key").agg(F.max(F.struct("degree", "set_id", "n"))["set_id"].alias("v"), F.max(F.struct("degree", "set_id", "n"))["n"].alias("m"))
    pairs = (members.join(centres, "key").where("set_id != v").where(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
             .select(F.col("set_id").alias("u"), "v", "n", "m").distinct())
    left, right = sets.toDF("u", "a"), sets.toDF("v", "b")
    common = F.size(F.array_intersect("a", "b"))
    return pairs.join(left, "u").join(right, "v").where(_linked(common, F.col("n"), F.col("m"), percent)).select("u", "v")


def _compare(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between sets of different components: those of one block with those of the other, or within one."""
    group = group.drop_duplicates("set_id").reset_index(drop=True)
    sizes = group["shingles"].map(len).to_numpy()
    components = pd.factorize(group["root"])[0]
    # A pair in different components has a member outside the largest one.
    usual = np.bincount(components).argmax()
    owners = np.repeat(np.arange(len(group)), sizes)
    everything = np.concatenate(group["shingles"].tolist())
    order = np.argsort(everything, kind="stable")
    everything, owners = everything[order], owners[order]
    links = []
    for i in np.flatnonzero(components != usual):
        own = group["shingles"].iat[i]
        first, last = np.searchsorted(everything, own), np.searchsorted(everything, own, side="right")
        counts = last - first
        places = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        common = np.bincount(owners[places], minlength=len(group))
        near = (100 * common >= percent * (sizes + sizes[i] - common)) & (components != components[i])
        for j in np.flatnonzero(near):
            links.append((group["set_id"].iat[i], group["set_id"].iat[j]))
            components[components == components[j]] = components[i]  # one link joins two components
    return pd.DataFrame(links, columns=["u", "v"])


def _remaining_links(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that join two components, from the buckets whose members lie in several."""
    placed = members.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    open_buckets = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")).where("size > 2 and low != high")
    # Buckets of the same sets need one comparison.
    open_buckets = open_buckets.groupBy("members", "size").agg(F.min(F.struct("key", "shingles")).alias("b")).select("b.key", "size", "b.shingles")
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    rows = placed.join(open_buckets.select("key", blocks.alias("blocks")), "key").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    # A set meets each other block in the group of the two.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_id", "root")
    return rows.join(sets, "set_id").groupBy("key", "i", "j").applyInPandas(lambda group: _compare(group, percent), "u binary, v binary")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(id, text_key, n_shingles, component, component_id, kept) for every row of ``docs``.

    Texts are linked if their sets have at least ``percent`` of their union in common.

    ``component_id`` is the smallest id that links lead to, the row's own included; ``kept`` marks the rows
    that have that id. ``component`` names the class itself, also where ids are NULL. A text without words is linked with nothing and kept. A NULL id counts as larger than
    all others. Rows that repeat an id and text are all marked alike. ``text_key`` is ``text_key(text)``.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).withColumn("text_key", text_key(F.col("text")))
    n_bands = band_count(percent)
    features = written(rows.mapInArrow(lambda batches: _signatures(batches, n_bands), "id long, text_key long, n_shingles long, set_id binary, bands array<long>"), "signatures")
    distinct = features.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    distinct = written(distinct, "shingle-sets")
    spread = distinct.select(F.explode("bands").alias("key"), "set_id", "n")
    shared = spread.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    members = written(spread.join(shared, "key"), "bucket-members")
    wanted = distinct.join(members.select("set_id").distinct(), "set_id", "left_semi").select("text_key").distinct()
    texts = rows.join(wanted, "text_key", "left_semi").select("text").distinct()
    sets = written(texts.mapInArrow(_sets, "set_id binary, shingles array<long>").dropDuplicates(["set_id"]), "candidate-sets")

    roots = connected_components(_star_links(members, sets, percent))
    more = written(_remaining_links(members, roots, sets, percent), "remaining-links")
    roots = connected_components(roots.toDF("u", "v").unionByName(more))

    placed = distinct.select("set_id", "first_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(smallest, "root").select("set_id", F.col("root").alias("component"), "component_id")
    found = features.drop("bands").join(ids, "set_id", "left").withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return found.select("id", "text_key", "n_shingles", "component", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row of each class of near copies, with unchanged columns: the one with the smallest id.

    Texts without words are in no class and stay. Of rows that repeat both id and text, one stays.
    """
    classes = written(near_duplicates(docs, doc_id, text, percent).where("component is not null"), "near-classes")
    place = F.struct(F.col("id").isNull(), "id", "text_key")
    first = classes.groupBy("component").agg(F.min(place).alias("first"))
    copies = classes.join(first, "component").where(place != F.col("first")).select(F.col("id").alias("copy_id"), F.col("text_key").alias("copy_key")).distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text_key"))
    left = packed.join(copies, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("text_key") == F.col("copy_key")), "left_anti")
    return left.dropDuplicates(["id", "text_key"]).select(*with_results("row", docs, {}))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
