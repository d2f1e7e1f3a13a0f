"""Find documents that contain benchmark items, by greedy string tiling.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Every run of ``seed`` words has a rolling hash; document and item
positions with equal hashes are joined. Consecutive shared seeds on one
diagonal are a common passage. For each document and item, the longest common
passage whose words are still free is marked as a tile, again and again, until
no passage of ``seed`` words is left. Tiles may lie in any order, so an item
whose sentences were rearranged is still covered.

A bitmap of fixed size holds the hashes of all benchmark seeds. It is the only
thing sent to every executor; it lets the scan of the documents drop nearly
all positions before the join, which then decides exactly.

Defined cases: null and empty texts match nothing, and neither do items with
fewer words than a seed, which can't be told from ordinary text. Repeated
document rows count once, repeated item rows too (of different texts under one
id, each is compared). Rows without an id are ignored. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import ALPHANUMERIC, grams, slices, texts_to_bytes, words

#: Bits of the seed bitmap, as a power of two: 2 MB at any size of the benchmark.
BITMAP_BITS = 24
#: Bytes of text whose words are hashed at once.
SLICE = 1 << 17
SEEDS = "id long, seed_hash long, position long, n_words long"


def _seeds(batches: Iterator[pa.RecordBatch], width: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Seed hashes of all positions, or of those whose bit is set."""
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(1))
        for low, high in slices(offsets, SLICE):
            found = words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], ALPHANUMERIC)
            hashes, whole = grams(found, width)
            if bitmap is not None:
                bit = hashes >> np.uint64(64 - BITMAP_BITS)
                whole &= (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            at = np.flatnonzero(whole)
            text = np.searchsorted(found.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(low + text)),
                    pa.array(hashes[at].view(np.int64)),
                    pa.array(at - found.first[text]),
                    pa.array(np.diff(found.first)[text]),
                ],
                names=["id", "seed_hash", "position", "n_words"],
            )


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit per possible hash prefix, set for those that occur."""
    prefix = F.shiftrightunsigned("seed_hash", 64 - BITMAP_BITS)
    filled = (
        seeds.groupBy(F.shiftrightunsigned(prefix, 6).alias("cell"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed_hash, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
    bitmap[filled["cell"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def tile(doc: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(document word, item word, length)`` from the positions of shared seeds."""
    order = np.lexsort((doc, doc - item))
    doc, item = doc[order], item[order]
    tiles = []
    while len(doc):
        new = np.r_[True, (np.diff(doc) != 1) | (np.diff(item) != 1)]
        start = np.flatnonzero(new)
        length = np.diff(np.r_[start, len(doc)])
        best = start[np.lexsort((item[start], doc[start], -length))[0]]
        d, i, n = int(doc[best]), int(item[best]), int(length[np.searchsorted(start, best)]) + seed - 1
        tiles.append((d, i, n))
        free = ((doc + seed <= d) | (doc >= d + n)) & ((item + seed <= i) | (item >= i + n))
        doc, item = doc[free], item[free]
    return tiles


def _tiles(pdf: pd.DataFrame, seed: int, coverage: float) -> pd.DataFrame:
    out = []
    for (doc_id, item_id, n_words), rows in pdf.groupby(["doc_id", "item_id", "item_words"]):
        tiles = tile(rows["position"].to_numpy(), rows["item_position"].to_numpy(), seed)
        covered = sum(n for _, _, n in tiles)
        if covered >= coverage * n_words:
            spans = [{"doc_word": d, "item_word": i, "length": n} for d, i, n in tiles]
            out.append((doc_id, item_id, n_words, covered, covered / n_words, spans))
    return pd.DataFrame(out, columns=["doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"])


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    seed: int = 5,
    coverage: float = 0.6,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items of which tiles cover at least a share of ``coverage``.

    Returns ``doc_id, item_id, item_words, covered_words, coverage, tiles``
    with one row per pair.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    item_seeds = items.distinct().mapInArrow(lambda b: _seeds(b, seed, None), SEEDS)
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(item_seeds))
    shared = stored(
        texts.mapInArrow(lambda b: _seeds(b, seed, bits.value), SEEDS)
        .select(F.col("id").alias("doc_id"), "seed_hash", "position")
        .join(
            item_seeds.select(
                F.col("id").alias("item_id"), "seed_hash", F.col("position").alias("item_position"), F.col("n_words").alias("item_words")
            ),
            "seed_hash",
        )
        .select("doc_id", "item_id", "item_words", "position", "item_position")
        .distinct(),
        "seeds",
    )
    # Seeds cover at most their own words each: pairs that can't reach the coverage need no tiling.
    enough = (
        shared.groupBy("doc_id", "item_id", "item_words")
        .agg(F.countDistinct("item_position").alias("n_seeds"))
        .where(F.col("n_seeds") * seed >= F.col("item_words") * coverage)
        .drop("n_seeds")
    )
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    return (
        shared.join(enough, ["doc_id", "item_id", "item_words"], "left_semi")
        .groupBy(F.pmod(F.xxhash64("doc_id", "item_id"), F.lit(groups)))
        .applyInPandas(
            lambda pdf: _tiles(pdf, seed, coverage),
            "doc_id long, item_id long, item_words long, covered_words long, coverage double, "
            "tiles array<struct<doc_word: long, item_word: long, length: long>>",
        )
    )
