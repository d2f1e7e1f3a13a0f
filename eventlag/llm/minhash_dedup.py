"""Near-duplicate documents by MinHash bands and odd sketches.

A document's words are runs of non-space bytes with A-Z lower-cased; its set
is its distinct word shingles. Two documents are linked when the Jaccard
similarity of their full sets reaches the threshold, and linked documents
form groups.

1. Documents with equal sets are one node from here on, so thousands of exact
   copies cost as much as one.
2. Every set gets ``BANDS * ROWS`` MinHash samples. Sets that agree on all
   samples of a band share a bucket; at similarity 0.8 a pair misses every
   bucket with a probability of about 3 in a million.
3. The samples are also folded into an odd sketch: a bitmap in which each
   sample flips one bit. The number of differing bits of two sketches tells
   how many samples differ, precisely so for similar sets. Candidates that
   are clearly dissimilar are dropped by it before their sets are read.
4. Each bucket member is compared with the bucket's smallest node, on full
   sets, which joins most members of large groups. Where a bucket still spans
   several groups, members of different groups are compared in blocks of
   bounded size, by sketch and then on full sets, until they are joined or no
   candidate is left. So no link between groups is lost, and no list of all
   pairs is made.

Defined cases: null, empty or blank texts have an empty set and no links. A
text shorter than the shingle width has its whole word sequence as the only
shingle. Rows with the same id count as one document for linking, and each
gets a result row. Rows without an id get a result row with a null component
and are kept. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.graph import connected_components
from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import binary_column, mix, shingles, slices, texts_to_bytes, words

BANDS, ROWS = 24, 4
SKETCH_BITS = 512
#: Sketches that put the similarity below the threshold less this margin (over six standard errors) end a candidate.
SKETCH_MARGIN = 0.27
#: Members of one bucket that one task compares at once with as many others.
BLOCK = 1000

SIGNATURES = "doc_id long, text_hash long, n_shingles long, s1 long, s2 long, bands array<long>, sketch binary"


def _minhash(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash samples, one row per non-empty set."""
    n = BANDS * ROWS
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(offsets) - 1, n), np.uint64)
    for low, high in slices(offsets, 1 << 15):
        part, at = values[offsets[low] : offsets[high]], offsets[low:high] - offsets[low]
        for k in range(n):
            out[low:high, k] = np.minimum.reduceat(part * factors[k], at)
    return out


def _odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: sample k with value v flips bit hash(k, v)."""
    n, k = samples.shape
    bit = mix(samples + np.arange(1, k + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)) % np.uint64(SKETCH_BITS)
    cell = np.arange(n)[:, None] * SKETCH_BITS + bit.astype(np.int64)
    flips = np.bincount(cell.ravel(), minlength=n * SKETCH_BITS).reshape(n, SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8), axis=1)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(1))
        for low, high in slices(offsets):
            sets, at = shingles(words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]), width)
            size = np.diff(at)
            some = np.flatnonzero(size)
            full = np.r_[at[:-1][some], at[-1]]
            key = np.zeros((2, high - low), np.int64)
            bands, sketch = np.zeros((0, BANDS), np.int64), np.zeros((0, SKETCH_BITS // 8), np.uint8)
            if len(some):
                for i, salt in enumerate((0, 0x5851F42D4C957F2D)):
                    key[i, some] = np.add.reduceat(mix(sets ^ np.uint64(salt)), full[:-1]).view(np.int64)
                samples = _minhash(sets, full)
                sketch = _odd_sketch(samples)
                folded = np.zeros((len(some), BANDS), np.uint64)
                for r in range(ROWS):
                    folded = mix(folded + samples[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
                bands = folded.view(np.int64)
            count = (size > 0).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    batch.column(2).slice(low, high - low),
                    pa.array(size),
                    pa.array(key[0]),
                    pa.array(key[1]),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count * BANDS)].astype(np.int32)), bands.ravel()),
                    binary_column(sketch.ravel(), np.r_[0, np.cumsum(count * (SKETCH_BITS // 8))]),
                ],
                names=["doc_id", "text_hash", "n_shingles", "s1", "s2", "bands", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(1))
        for low, high in slices(offsets):
            sets, at = shingles(words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), binary_column(sets, at)], names=["node", "members"]
            )


def _estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Similarity of two sets from the bits in which their odd sketches differ."""
    flips = np.log1p(-2 * np.minimum(differing_bits, SKETCH_BITS * 0.4999) / SKETCH_BITS) / np.log1p(-2 / SKETCH_BITS)
    return 1 - flips / 2 / (BANDS * ROWS)


def _sketch_words(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _likely(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Candidate pairs that their sketches don't rule out."""
    for pdf in batches:
        if len(pdf):
            apart = np.bitwise_count(_sketch_words(pdf["sketch_a"]) ^ _sketch_words(pdf["sketch_b"])).sum(1)
            yield pdf.loc[_estimated_similarity(apart) >= threshold - SKETCH_MARGIN, ["a", "b"]]


def _confirm(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs whose full sets are similar enough, in whole numbers."""
    for pdf in batches:
        keep = np.zeros(len(pdf), bool)
        for i, (x, y) in enumerate(zip(pdf["members_a"], pdf["members_b"], strict=True)):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
        yield pdf.loc[keep, ["a", "b"]]


def _similar_to(own: np.ndarray, others: list[bytes], percent: int) -> np.ndarray:
    """Which of some sets are similar enough to one set, in whole numbers."""
    sizes = np.array([len(x) // 8 for x in others])
    members = np.frombuffer(b"".join(others), np.uint64)
    at = np.minimum(np.searchsorted(own, members), len(own) - 1)
    common = np.add.reduceat((own[at] == members).astype(np.int64), np.r_[0, np.cumsum(sizes)[:-1]])
    return 100 * common >= percent * (sizes + len(own) - common)


def _open_pairs(left: pd.DataFrame, group: np.ndarray, row: tuple, percent: int, band: int) -> np.ndarray:
    """Similarity of one member's sketch to others that it must still be compared with; 0 for the rest.

    A pair that shares an earlier band is left to that band's bucket.
    """
    apart = np.bitwise_count(_sketch_words(left["sketch"]) ^ np.frombuffer(row.sketch, np.uint64)).sum(1)
    similarity = _estimated_similarity(apart)
    similarity[(group == row.component) | (similarity < percent / 100 - SKETCH_MARGIN)] = 0
    near = np.flatnonzero(similarity)
    earlier = [bool((bands[:band] == row.bands[:band]).any()) for bands in left["bands"].iloc[near]]
    similarity[near[np.array(earlier, bool)]] = 0
    return similarity


def _undecided(pdf: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Members of a bucket block that have at least one pair to compare on full sets."""
    left, right = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1]
    group, band = left["component"].to_numpy(), int(pdf["band"].iloc[0])
    needed, own = np.zeros(len(left), bool), np.zeros(len(right), bool)
    for i, row in enumerate(right.itertuples(index=False)):
        pairs = _open_pairs(left, group, row, percent, band) > 0
        needed |= pairs
        own[i] = pairs.any()
    return pd.concat([left[needed], right[own]])


def _across_groups(pdf: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between different groups in one block of a bucket, as many as join them.

    Each member outside the bucket's main group is compared with all members
    of other groups, the most similar sketches first, and with no more of a
    group once it belongs to it.
    """
    left, right = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1].reset_index(drop=True)
    nodes, sets, group = left["node"].to_numpy(), left["members"].to_numpy(), left["component"].to_numpy().copy()
    band, found = int(pdf["band"].iloc[0]), []
    for row in right.itertuples(index=False):
        similarity = _open_pairs(left, group, row, percent, band)
        todo = np.argsort(-similarity, kind="stable")[: np.count_nonzero(similarity)]
        own, step, mine = np.frombuffer(row.members, np.uint64), 4, row.component
        while len(todo):
            now, todo = todo[:step], todo[step:]
            for k in now[_similar_to(own, sets[now].tolist(), percent)]:
                if group[k] != mine:
                    found.append((row.node, nodes[k]))
                    group[group == group[k]] = mine
            todo, step = todo[group[todo] != mine], min(step * 4, 256)
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id, text_hash`` (by ``xxhash64``),
    ``n_shingles, component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (it is that smallest id). See the module's text for the defined cases.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(partial(_signatures, width=width), SIGNATURES), "signatures")

    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("s1", "s2").agg(F.min("doc_id").alias("node"))
    nodes = stored(
        filled.join(classes, ["s1", "s2"]).where("doc_id = node").dropDuplicates(["node", "s1", "s2"]).select("node", "bands", "sketch"),
        "nodes",
    )
    members = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(buckets, "bucket"), "buckets")
    nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(sets.mapInArrow(partial(_sets, width=width), "node long, members binary"), "sets")

    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))

    likely = (
        members.where("node <> first")
        .select(F.col("node").alias("a"), F.col("first").alias("b"))
        .distinct()
        .join(side(nodes, "a", "sketch"), "a")
        .join(side(nodes, "b", "sketch"), "b")
        .mapInPandas(partial(_likely, threshold=percent / 100), "a long, b long")
    )
    links = (
        likely.join(side(sets, "a", "members"), "a")
        .join(side(sets, "b", "members"), "b")
        .mapInPandas(partial(_confirm, percent=percent), "a long, b long")
    )
    groups = connected_components(links)

    # Larger buckets that still span several groups: compare members of different groups.
    placed = (
        members.where("n > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("n")
    )
    main = F.max(F.when(F.col("node") == F.col("first"), F.col("component")))
    split = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), main.alias("main"), F.count("*").alias("n"))
        .where("low <> high")
    )
    apart = placed.join(split, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    outside = apart.where("outside").groupBy("bucket").agg(F.count("*").alias("n_outside"))
    apart = (
        apart.join(outside, "bucket")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("outside_blocks", F.ceil(F.col("n_outside") / BLOCK))
        .withColumn("place", F.xxhash64("node"))
    )
    row = ["bucket", "band", "node", "component"]
    left = apart.select(
        *row, F.lit(0).alias("side"), F.expr("pmod(place, blocks)").alias("i"), F.expr("explode(sequence(0, outside_blocks - 1))").alias("j")
    )
    right = apart.where("outside").select(
        *row, F.lit(1).alias("side"), F.expr("explode(sequence(0, blocks - 1))").alias("i"), F.expr("pmod(place, outside_blocks)").alias("j")
    )
    rows = "bucket long, band int, node long, component long, side int, i long, j long, bands array<long>, sketch binary"
    undecided = (
        left.unionByName(right)
        .join(nodes, "node")
        .select(*[c.split()[0] for c in rows.split(", ")])
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda block: _undecided(block, percent), rows)
    )
    more = (
        stored(undecided, "undecided")
        .join(sets, "node")
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda block: _across_groups(block, percent), "a long, b long")
    )
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    return (
        signed.join(classes, ["s1", "s2"], "left")
        .join(groups, "node", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
