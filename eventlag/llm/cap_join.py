"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the unit sphere, and a vector belongs to every
filter whose direction it exceeds a fixed dot product with. Vectors at a
cosine of 0.95 share most of their filters; unrelated ones share hardly any.
The directions form a random product code: each is a pair of short codewords,
one for each half of the randomly rotated vector, so all exceeded filters are
listed from two short lists of dot products without visiting every filter.

Equal vectors are one node with a weight, so a vector repeated in a third of
all rows costs as much as one. Rows are joined on filters and verified with
exact cosines in blocks of bounded size. A pair that shares several filters
counts in the smallest of them only. Tasks return counts and the links of a
spanning forest, never lists of pairs.

Recall depends on the expected number of filters per vector
(``FILTERS_PER_VECTOR``); the number of filters grows with the table, so the
members per filter stay about the same at any size.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing, and so do vectors of different lengths. Repeated
rows count as vectors of their own. Rows without an id count as links of
others and get a null component. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.graph import connected_components
from eventlag.llm.storage import stored

TABLES = 2
FILTERS_PER_VECTOR = 40
MEMBERS_PER_FILTER = 32
#: Members of one filter that one task compares at once with as many others.
BLOCK = 1500
#: Filter memberships that share a task group.
GROUP_ROWS = 8000


@lru_cache(4)
def _code(dim: int, table: int, n_codes: int, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Rotation, both codeword lists and the least dot product for one product code.

    ``share`` of all filters are exceeded on average; the dot product for that
    is measured on fixed random directions, as it depends on ``dim``.
    """
    random = np.random.default_rng([dim, table])
    rotation = np.linalg.qr(random.standard_normal((dim, dim)))[0]
    first, second = (random.standard_normal((n_codes, d)) for d in (dim // 2, dim - dim // 2))
    first, second = (c / np.linalg.norm(c, axis=1, keepdims=True) / math.sqrt(2) for c in (first, second))
    probe = random.standard_normal((64, dim))
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)
    a, b = probe[:, : dim // 2] @ first[:512].T, probe[:, dim // 2 :] @ second[:512].T
    return rotation, first, second, float(np.quantile(a[:, :, None] + b[:, None, :], 1 - share))


def exceeded_filters(unit: np.ndarray, n_codes: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and ids of all exceeded filters; each row also gets the closest filter of every code."""
    rows, filters = [], []
    dim = unit.shape[1]
    for table in range(TABLES):
        rotation, first, second, least = _code(dim, table, n_codes, share)
        turned = unit @ rotation
        a, b = turned[:, : dim // 2] @ first.T, turned[:, dim // 2 :] @ second.T
        row, i = np.nonzero(a >= least - b.max(1, keepdims=True))
        for low in range(0, len(row), 1 << 14):
            r, k = row[low : low + (1 << 14)], i[low : low + (1 << 14)]
            hit, j = np.nonzero(a[r, k][:, None] + b[r] >= least)
            rows.append(r[hit])
            filters.append((table * n_codes + k[hit]) * n_codes + j)
        rows.append(np.arange(len(unit)))
        filters.append((table * n_codes + a.argmax(1)) * n_codes + b.argmax(1))
    both = np.unique(np.c_[np.concatenate(rows), np.concatenate(filters)], axis=0)
    return both[:, 0], both[:, 1]


def _memberships(batches: Iterator[pd.DataFrame], n_codes: int, share: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for dim, same in pdf.groupby(pdf["vector"].map(len)):
            for low in range(0, len(same), 1024):
                part = same.iloc[low : low + 1024]
                unit = np.array(part["vector"].tolist(), np.float64)
                unit /= np.abs(unit).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                wide = np.pad(unit, ((0, 0), (0, max(0, 4 - dim))))
                row, filters = exceeded_filters(wide, n_codes, share)
                own = np.split(filters, np.searchsorted(row, np.arange(1, len(part))))
                cells = pd.DataFrame(
                    {
                        "node": part["node"].to_numpy(),
                        "weight": part["weight"].to_numpy(),
                        "filters": [x.astype(np.int64).tobytes() for x in own],
                        "unit": [x.tobytes() for x in unit],
                    }
                ).iloc[row]
                # Vectors of different lengths never share a filter.
                yield cells.assign(filter=filters * 100_003 + dim)


def _first_shared(a: list[bytes], b: list[bytes], current: int, near: np.ndarray) -> np.ndarray:
    """``near`` without pairs that also share a filter smaller than ``current``."""
    rows, cols = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    if not len(rows):
        return near
    sides = []
    for cells, own in ((a, rows), (b, cols)):
        lists = [np.frombuffer(cells[i], np.int64) for i in own]
        where, what = np.repeat(np.arange(len(own)), [len(x) for x in lists]), np.concatenate(lists)
        sides.append((where[what < current], what[what < current], len(own)))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    out = near.copy()
    for low in range(0, len(shared), 2048):
        ids, marks = shared[low : low + 2048], []
        for where, what, n in sides:
            at = np.minimum(np.searchsorted(ids, what), len(ids) - 1)
            hit = ids[at] == what
            mark = np.zeros((n, len(ids)), np.float32)
            mark[where[hit], at[hit]] = 1
            marks.append(mark)
        out[np.ix_(rows, cols)] &= marks[0] @ marks[1].T < 0.5
    return out


def _compare(a: pd.DataFrame, b: pd.DataFrame | None, current: int, least: float) -> Iterator[pd.DataFrame]:
    """Links within ``a``, or between ``a`` and ``b``, as counts and spanning links."""
    x = np.frombuffer(b"".join(a["unit"]), np.float64).reshape(len(a), -1)
    other = a if b is None else b
    y = x if b is None else np.frombuffer(b"".join(b["unit"]), np.float64).reshape(len(b), -1)
    near = x @ y.T >= least
    if b is None:
        np.fill_diagonal(near, False)
    near = _first_shared(a["filters"].tolist(), other["filters"].tolist(), current, near)
    if not near.any():
        return
    label_a, label_b = a["node"].to_numpy(), other["node"].to_numpy()
    none = np.iinfo(np.int64).max
    low_a = low_b = None
    while True:  # smallest node reachable within this block
        low_a = np.minimum(label_a, np.where(near, label_b, none).min(1))
        low_b = low_a if b is None else np.minimum(label_b, np.where(near, low_a[:, None], none).min(0))
        if (low_a == label_a).all() and (low_b == label_b).all():
            break
        label_a, label_b = low_a, low_b
    yield pd.DataFrame({"node": a["node"].to_numpy(), "other": low_a, "links": near @ other["weight"].to_numpy()})
    if b is not None:
        yield pd.DataFrame({"node": b["node"].to_numpy(), "other": low_b, "links": a["weight"].to_numpy() @ near})


def _verify(pdf: pd.DataFrame, least: float) -> pd.DataFrame:
    out = [pd.DataFrame({"node": [], "other": [], "links": []}, dtype=np.int64)]
    for (current, i, j), rows in pdf.groupby(["filter", "i", "j"], sort=False):
        if len(rows) > 1:
            a, b = (rows, None) if i == j else (rows[rows["block"] == i], rows[rows["block"] == j])
            out += [x[x["links"] > 0] for x in _compare(a, b, current // 100_003, least)]
    return pd.concat(out)


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` in double precision.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (it is that smallest id).
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "vectors"
    )
    n = max(classes.count(), 1)
    share = min(0.05, MEMBERS_PER_FILTER / n)
    n_codes = math.ceil(math.sqrt(FILTERS_PER_VECTOR / share / TABLES))

    found = (
        classes.where("node is not null")
        .repartition(classes.sparkSession.sparkContext.defaultParallelism)
        .mapInPandas(
            lambda batches: _memberships(batches, n_codes, share),
            "node long, weight long, filters binary, unit binary, filter long",
        )
    )
    found = stored(found, "filters")
    sizes = found.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    groups = math.ceil(n * FILTERS_PER_VECTOR / GROUP_ROWS)
    placed = (
        found.join(sizes, "filter")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "with"))
        .withColumn("j", F.greatest("block", "with"))
        .withColumn("group", F.when(F.col("blocks") > 1, -F.col("filter") - 1).otherwise(F.pmod(F.xxhash64("filter"), F.lit(groups))))
    )
    links = stored(
        placed.select("group", "i", "j", "filter", "block", "node", "weight", "filters", "unit")
        .groupBy("group", "i", "j")
        .applyInPandas(lambda pdf: _verify(pdf, cosine), "node long, other long, links long"),
        "links",
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = classes.join(counts, "node", "left").join(components, "node", "left")
    return (
        rows.join(classes, "vector", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("links") + F.col("weight") - 1, F.col("weight") - 1, F.lit(0)).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "node", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
