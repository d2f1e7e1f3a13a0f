"""Remove long passages that an earlier document already has.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed. Strings are compared as UTF-8 bytes of
the input and never cross from one document to the next.

0. A text that an earlier document has whole is removed whole, and takes no part
   in the rest: whatever it has, the earlier document has too.
1. Each string has a key: the smallest hash among its short byte runs. Equal
   strings have equal keys, and neighbouring strings mostly share one, so a
   text falls into short pieces of one key each.
2. Keys that occur in one document only can't matter. All documents' keys are
   counted, and a bitmap of the repeated ones rules nearly all others out.
3. The remaining pieces are grouped by key. Each group is a set of shards
   whose suffixes are sorted, giving a Burrows-Wheeler transform per shard.
   The transforms are merged by refining their interleave one character at a
   time: after n steps it is the order by the first n bytes, and its classes
   are the intervals with a common prefix of n. No suffix is compared again.
   The smallest document of each class at depth ``length`` marks what later
   documents lose.
4. Where a passage that many documents share begins or ends, its keys also
   have each document's own text around it. Pieces of keys that would have more
   than ``KEY_BYTES`` of them are cut into single strings, each its own key,
   which spread over all groups and are merged there like the others. Which
   keys these are is estimated from one document in ``SAMPLE``; the result is
   the same whichever way a piece goes.

Defined cases: null and empty texts have nothing to remove. Rows that share an
id don't remove text from each other. Rows without an id are kept whole and
remove nothing from others. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import binary_column, mix, slices, texts_to_bytes

#: Bytes of the runs whose smallest hash is a string's key. Shorter runs recur in unrelated texts.
RUN = 20
#: Keys are counted by this many first bits: those of their range, and three bytes more.
RANGE_BITS, REST_BITS = 11, 24
#: Bits that the bitmap has for each range, as a power of two (32 MB in all), and by how much these powers may grow.
BITMAP_BITS, MORE_BITS = 17, 2
#: The least such power, and by how much it is below that of the text's bytes: short texts need no large bitmap.
LEAST_BITS, BITS_BELOW = 10, 15
#: Bytes of text from which on the bitmap grows with them.
BITMAP_TEXT = 1 << 33
#: Keys that a task gathers before it passes them on.
KEYS = 1 << 19
#: Strings in one piece at most; only periodic text has longer runs of one key.
PIECE = 64
#: Bytes of pieces of one key at most, bytes of input whose pieces are merged at once, and bytes of a single shard.
KEY_BYTES, GROUP_BYTES, SHARD_BYTES = 1_000_000, 600_000, 1 << 17
#: Bytes of text that are cut into pieces at once.
SLICE = 1 << 17
#: Bytes of pieces that a task gathers before it makes them distinct.
BUFFER = 1 << 22
#: One document in so many shows which keys have too many pieces.
SAMPLE = 32
#: Ends a piece within a shard; no UTF-8 text has this byte.
END = 255


def string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """Key of the string of ``length`` bytes from every position on."""
    # Hashes of runs of 1, 2, 4 ... bytes, put together to runs of the wanted size.
    doubled, size, runs, done, base = mix(np.arange(1, 257, dtype=np.uint64))[data], 1, None, 0, 0x9E3779B97F4A7C15
    while size <= RUN:
        if RUN & size:
            part = doubled if runs is None else runs[: len(doubled) - done] * np.uint64(pow(base, size, 1 << 64)) + doubled[done:]
            runs, done = part, done + size
        doubled = doubled[:-size] * np.uint64(pow(base, size, 1 << 64)) + doubled[size:]
        size *= 2
    least, width, want = mix(runs), 1, length - RUN + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte, strings and key of every piece of some texts."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    keys = string_keys(data, length)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[: len(keys)] == text[length - 1 :]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (text[1 : len(keys)] != text[: len(keys) - 1]) | (whole[1:] != whole[:-1])]
    starts = np.flatnonzero(new)
    counts = np.diff(np.r_[starts, len(keys)])
    parts = -(-counts // PIECE)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, counts = np.repeat(starts, parts) + part * PIECE, np.minimum(np.repeat(counts, parts) - part * PIECE, PIECE)
    use = whole[starts]
    return text[starts[use]], starts[use], counts[use], mix(keys[starts[use]])


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """Three bits for each key in the bitmap of repeated keys, within the key's range."""
    short = keys >> np.uint64(64 - RANGE_BITS - REST_BITS)
    spread, low = mix(short), np.uint64((1 << bits) - 1)
    begin = short >> np.uint64(REST_BITS) << np.uint64(bits)
    return np.stack([begin | spread >> np.uint64(shift) & low for shift in (0, 21, 42)])


def _twice_at_most(values: np.ndarray) -> np.ndarray:
    """Sorted values with no more than two of each."""
    values = np.sort(values)
    return values[np.r_[np.ones(min(2, len(values)), bool), values[2:] != values[:-2]]]


def _key_ranges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Keys of each document, packed by range over up to ``KEYS`` of them."""
    seen: list[np.ndarray] = []

    def packed() -> pa.RecordBatch:
        short = _twice_at_most(np.concatenate(seen) >> np.uint64(64 - RANGE_BITS - REST_BITS))
        seen.clear()
        where = np.searchsorted(short, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(REST_BITS))
        used = np.flatnonzero(np.diff(where))
        rest = short.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].ravel()
        columns = [pa.array(used.astype(np.int32)), binary_column(rest, 3 * np.r_[where[used], where[-1]])]
        return pa.RecordBatch.from_arrays(columns, names=["range", "keys"])

    for batch in batches:
        data, offsets = texts_to_bytes(batch.column("text"))
        for low, high in slices(offsets, SLICE):
            text, _, _, keys = _pieces(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], length)
            order = np.lexsort((text, keys))
            text, keys = text[order], keys[order]
            seen.append(keys[np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]])
            if sum(map(len, seen)) > KEYS:
                yield packed()
    if seen:
        yield packed()


def _marks(number: int, packed: bytes, bits: int) -> np.ndarray:
    """Part of the bitmap for one range, from all documents' keys there."""
    rest = np.zeros((len(packed) // 3, 4), np.uint8)
    rest[:, :3] = np.frombuffer(packed, np.uint8).reshape(-1, 3)
    rest = np.sort(rest.view("<u4").ravel())
    repeated = rest[1:][rest[1:] == rest[:-1]].astype(np.uint64) | np.uint64(number << REST_BITS)
    marked = np.zeros(1 << bits, bool)
    marked[_cells(repeated << np.uint64(64 - RANGE_BITS - REST_BITS), bits) & np.uint64((1 << bits) - 1)] = True
    return np.packbits(marked, bitorder="little")


def _bitmap_bits(total: int) -> int:
    """Bits that the bitmap has for each range, as a power of two, for so many bytes of text."""
    most = BITMAP_BITS + min((total // BITMAP_TEXT).bit_length(), MORE_BITS)
    return min(max(total.bit_length() - BITS_BELOW, LEAST_BITS), most)


def _repeated_keys(ranges: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the keys that occur in two documents and more."""

    def mark(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _marks(int(pdf["range"].iloc[0]), b"".join(pdf["keys"]), bits)
        return pd.DataFrame({"range": pdf["range"].iloc[:1], "marks": [found.tobytes()]})

    bitmap = np.zeros((1 << RANGE_BITS, 1 << bits - 3), np.uint8)
    marked = ranges.groupBy("range").applyInPandas(mark, "range int, marks binary").toArrow()
    for where, marks in zip(marked["range"].to_numpy(), marked["marks"], strict=True):
        bitmap[where] = np.frombuffer(marks.as_buffer(), np.uint8)
    return bitmap.ravel()


def _among(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each key."""
    cells = _cells(keys, len(bitmap).bit_length() + 2 - RANGE_BITS)
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).all(0)


PLACES = "doc_id long, text_hash long, start long, key long, piece_hash long"
PIECES = "key long, piece_hash long, piece binary, first_doc long, last_doc long"


def _selected(
    batches: Iterator[pa.RecordBatch], length: int, bitmap: np.ndarray, crowded: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces whose key other documents may have too: row, first byte, key, hash, and their text with offsets."""
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(2))
        for low, high in slices(offsets, SLICE):
            own = data[offsets[low] : offsets[high]]
            at = offsets[low : high + 1] - offsets[low]
            text, starts, counts, keys = _pieces(own, at, length)
            use = np.flatnonzero(_among(keys, bitmap))
            # Pieces of crowded keys become single strings.
            single = np.isin(keys[use], crowded)
            parts = np.where(single, counts[use], 1)
            use, single = np.repeat(use, parts), np.repeat(single, parts)
            part = np.arange(len(use)) - np.repeat(np.cumsum(parts) - parts, parts)
            text, starts, sizes, keys = text[use], starts[use] + part, np.where(single, 1, counts[use]) + length - 1, keys[use]
            ends = np.r_[0, np.cumsum(sizes)]
            place = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
            flat = own[place + np.repeat(starts, sizes)]
            # In place: these arrays have eight bytes for each byte of the pieces.
            weighted = flat.astype(np.uint64)
            weighted += np.uint64(1)
            weighted *= np.uint64(0x9E3779B97F4A7C15)
            weighted += place.view(np.uint64)
            del place
            hashes = np.add.reduceat(mix(weighted), ends[:-1]) if len(use) else keys
            del weighted
            keys = np.where(single, mix(hashes), keys)
            yield batch, low + text, starts - at[text], keys, hashes, flat, ends


def _places(batches: Iterator[pa.RecordBatch], length: int, bitmap: np.ndarray, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Where the pieces stand."""
    for batch, row, start, keys, hashes, _, _ in _selected(batches, length, bitmap, crowded):
        columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(start)]
        columns += [pa.array(keys.view(np.int64)), pa.array(hashes.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "start", "key", "piece_hash"])


def _distinct_pieces(batches: Iterator[pa.RecordBatch], length: int, bitmap: np.ndarray, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Different pieces with their first and last document, made distinct over up to ``BUFFER`` bytes of them."""
    buffer: list[pa.RecordBatch] = []
    names = ["key", "piece_hash", "piece", "first_doc", "last_doc"]

    def flush() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(buffer).combine_chunks()
        keys, hashes, doc = (rows.column(c).to_numpy() for c in ("key", "piece_hash", "first_doc"))
        order = np.lexsort((doc, hashes, keys))
        new = np.flatnonzero(np.r_[True, (np.diff(keys[order]) != 0) | (np.diff(hashes[order]) != 0)])
        first, last = order[new], order[np.r_[new[1:], len(order)] - 1]
        buffer.clear()
        # In small batches, which take little memory on their way.
        for low in range(0, len(first), 1 << 14):
            some = slice(low, low + (1 << 14))
            columns = [rows.column(c).combine_chunks().take(pa.array(first[some])) for c in names[:4]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(doc[last[some]])], names=names)

    for batch, row, _, keys, hashes, flat, ends in _selected(batches, length, bitmap, crowded):
        doc = batch.column(0).take(pa.array(row))
        if len(row):
            columns = [pa.array(keys.view(np.int64)), pa.array(hashes.view(np.int64)), binary_column(flat, ends), doc, doc]
            buffer.append(pa.RecordBatch.from_arrays(columns, names=names))
        if sum(b.nbytes for b in buffer) > BUFFER:
            yield from flush()
    if buffer:
        yield from flush()


def _piece_sizes(batches: Iterator[pa.RecordBatch], length: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Key, hash and bytes of pieces."""
    for _, _, _, keys, hashes, _, ends in _selected(batches, length, bitmap, np.zeros(0, np.uint64)):
        columns = [pa.array(keys.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(np.diff(ends))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "piece_hash", "bytes"])


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a circular text in the order of their next ``depth`` bytes at least."""
    rank, width = np.zeros(len(text), np.int64), 7
    for k in range(width):
        rank = rank << 8 | np.roll(text, -k)
    # As many ranks as fit into 63 bits are put together at once.
    joined = 3 if len(text) < 1 << 21 else 2
    while True:
        order = np.argsort(rank)
        if width >= depth:
            return order
        ranked = rank[order]
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
        own = rank
        for k in range(1, joined):
            rank = rank * len(text) + np.roll(own, -width * k)
        width *= joined


def transform(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform over pairs: the two bytes before each suffix, and the row of the suffix they begin."""
    rank = np.empty(len(text), np.int32)
    rank[order] = np.arange(len(text), dtype=np.int32)
    return np.roll(text, 2)[order].astype(np.uint16) << 8 | np.roll(text, 1)[order], np.roll(rank, 2)[order]


def merge_transforms(transforms: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of several transforms, refined to an even ``depth`` two bytes at a time.

    Returns rows of the concatenated transforms in merged order and their
    class: rows with the first ``depth`` bytes in common. Rows that are alone
    in their class are left out as soon as they are: whatever precedes a
    suffix that occurs once makes one that occurs once.
    """
    base = np.cumsum([0, *(len(letters) for letters, _ in transforms)]).astype(np.int32)
    letters = np.concatenate([letters for letters, _ in transforms])
    before = np.concatenate([rows + b for (_, rows), b in zip(transforms, base, strict=False)])
    rows, classes = np.arange(len(letters), dtype=np.int32), np.zeros(len(letters), np.int32)
    for _ in range(0, depth, 2):
        # Rows that follow a pair stand, in their present order, where that pair's suffixes stand next.
        letter = letters[rows]
        order = np.argsort(letter, kind="stable")
        letter, classes, rows = letter[order], classes[order], before[rows[order]]
        new = np.r_[True, (letter[1:] != letter[:-1]) | (classes[1:] != classes[:-1])][: len(rows)]
        shared = ~(new & np.r_[new[1:], True][: len(rows)])
        rows, classes = rows[shared], np.cumsum(new[shared], dtype=np.int32)
    return rows, classes


def _first_documents(pdf: pd.DataFrame, length: int) -> pd.DataFrame:
    """For runs of strings within pieces, the first document that has them."""
    low, high = pdf.groupby("key")["first_doc"].transform("min"), pdf.groupby("key")["last_doc"].transform("max")
    pdf = pdf[low < high]
    spread = pdf.groupby(["key", "piece_hash"])
    pdf = pdf.assign(first_doc=spread["first_doc"].transform("min"), last_doc=spread["last_doc"].transform("max"))
    pdf = pdf.drop_duplicates(["key", "piece_hash"])
    if pdf.empty:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "piece_hash", "skip", "strings", "first_doc")})
    sizes = pdf["piece"].map(len).to_numpy()
    shard = (np.cumsum(sizes + 1) - 1) // SHARD_BYTES
    texts, suffixes, transforms, base = [], [], [], 0
    for _, own in pdf.groupby(shard)["piece"]:
        text = np.frombuffer(b"\xff".join(own) + b"\xff", np.uint8)
        order = sorted_suffixes(text, length)
        texts.append(text)
        suffixes.append(order + base)
        transforms.append(transform(text, order))
        base += len(text)
    rows, classes = merge_transforms(transforms, length)
    position = np.concatenate(suffixes)[rows]
    begins = np.r_[0, np.cumsum(sizes + 1)]
    piece = np.repeat(np.arange(len(pdf)), sizes + 1)
    inside = np.arange(base) + length <= np.repeat(begins[1:] - 1, sizes + 1)
    none = np.iinfo(np.int64).max
    document = np.where(inside, pdf["first_doc"].to_numpy()[piece], none)
    first = document.copy()
    if len(position):
        lowest = np.minimum.reduceat(document[position], np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]]))
        first[position] = lowest[classes - 1]
    first = np.where(inside, first, none)
    new = np.r_[True, (first[1:] != first[:-1]) | (piece[1:] != piece[:-1])]
    starts = np.flatnonzero(new)
    strings = np.diff(np.r_[starts, base])
    use = first[starts] < pdf["last_doc"].to_numpy()[piece[starts]]
    starts, strings = starts[use], strings[use]
    own = pdf.iloc[piece[starts]]
    return pd.DataFrame(
        {
            "key": own["key"].to_numpy(),
            "piece_hash": own["piece_hash"].to_numpy(),
            "skip": starts - begins[piece[starts]],
            "strings": strings,
            "first_doc": first[starts],
        }
    )


def _cut_part(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, at = texts_to_bytes(texts)
    own = spans.flatten()
    row = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start, stop = (at[row] + own.field(c).to_numpy(zero_copy_only=False) for c in ("start", "stop"))
    order = np.argsort(start)
    row, start, reach = row[order], start[order], np.maximum.accumulate(stop[order])
    # Spans that overlap or touch make one run; a run ends with its text.
    first = np.flatnonzero(np.r_[True, (start[1:] > reach[:-1]) | (row[1:] != row[:-1])][: len(row)])
    last = np.r_[first[1:], len(row)][: len(first)] - 1
    row, start, stop = row[first], start[first], reach[last]
    removed = np.zeros(len(texts), np.int64)
    np.add.at(removed, row, stop - start)
    if len(row):
        edges = np.zeros(len(data) + 1, np.int8)
        edges[start] += 1
        edges[stop] -= 1
        data = data[np.cumsum(edges[:-1], dtype=np.int8) == 0]
    sizes = np.diff(at)
    columns = [pa.array(sizes), pa.array(removed), pa.array(np.bincount(row, minlength=len(texts)))]
    return pa.StructArray.from_arrays(
        [*columns, binary_column(data, np.r_[0, np.cumsum(sizes - removed)])], ["n_bytes", "n_removed", "n_spans", "kept"]
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans, a slice at a time: marking the spans takes several bytes for each byte of text."""
    _, at = texts_to_bytes(texts)
    parts = [_cut_part(texts.slice(low, high - low), spans.slice(low, high - low)) for low, high in slices(at, SLICE)]
    return pa.concat_arrays(parts) if parts else _cut_part(texts, spans)


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """A text's bytes without its marked spans (``kept``), with ``n_bytes``, ``n_removed`` and ``n_spans``."""
    cut = F.arrow_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    # Otherwise Spark cuts the texts again for every filter on the result, each time in a further Python worker.
    return cut.asNondeterministic()(text, spans)


def _may_be_among(found: DataFrame, column: str) -> tuple[Callable[[Column], Column], Callable[[pa.Array], pa.Array]]:
    """The cell of a long, and a test of cells that holds for every value of a column of longs and for few others.

    It reads a bitmap of 2 MB at any size of ``found``; rows that fail it need no join.
    """
    size = 1 << 24
    cell = F.pmod(F.xxhash64(column), F.lit(size))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), {size}) & 63 as int))")
    words = found.groupBy(F.shiftright(cell, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(size >> 6, np.uint64)
    bitmap[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    shared = found.sparkSession.sparkContext.broadcast(bitmap)

    def test(cells: pa.Array) -> pa.Array:
        at = cells.to_numpy(zero_copy_only=False).astype(np.uint64)
        return pa.array((shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    return lambda value: F.pmod(F.xxhash64(value), F.lit(size)), test


def repeated_spans(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents repeat strings of ``length`` (an even number of) bytes and more from earlier ones.

    Returns ``doc_id, text_hash`` (of the text by ``xxhash64``) and ``spans``,
    an array of first bytes and ends that may overlap, for documents that have
    any.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    named = texts.where("doc_id is not null")
    hashed = named.withColumn("second_hash", F.xxhash64(F.lit("second"), "text"))
    copied = hashed.groupBy("text_hash", "second_hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copied = stored(copied, "copied-texts")
    # Only texts that may have copies are shuffled and stored; the others are read where they are.
    cell, several = _may_be_among(copied, "text_hash")
    some = hashed.where(F.arrow_udf(several, "boolean")(cell(F.col("text_hash"))))
    marked = stored(some.join(copied.drop("last"), ["text_hash", "second_hash"], "left"), "marked-texts")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("stop")))
    copies = marked.where((F.col("doc_id") > F.col("first")) & (F.octet_length("text") >= length))
    kept = marked.where("first is null or doc_id = first").select("doc_id", "text_hash", "text")
    others = named.withColumn("cell", cell(F.col("text_hash")))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few texts at a time, since filtering copies them.
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                yield part.filter(pc.invert(several(part.column("cell"))))

    def over_texts(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], kind: str, which: Column | str = "true") -> DataFrame:
        """``work`` on all texts but those that an earlier document has whole."""
        return others.where(which).mapInArrow(lambda b: work(single(b)), kind).unionByName(kept.where(which).mapInArrow(work, kind))

    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = over_texts(lambda b: _key_ranges(b, length), "range int, keys binary")
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeated_keys(ranges, _bitmap_bits(total)))
    sizes = over_texts(
        lambda b: _piece_sizes(b, length, bitmap.value),
        "key long, piece_hash long, bytes long",
        F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0,
    ).distinct()
    # Few at any size: each stands for KEY_BYTES of pieces.
    full = sizes.groupBy("key").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") * SAMPLE > KEY_BYTES).select("key").toPandas()
    crowded = full["key"].to_numpy(np.int64).view(np.uint64)
    places = over_texts(lambda b: _places(b, length, bitmap.value, crowded), PLACES)
    pieces = over_texts(lambda b: _distinct_pieces(b, length, bitmap.value, crowded), PIECES)
    groups = total // GROUP_BYTES + 1
    firsts = pieces.groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInPandas(
        lambda pdf: _first_documents(pdf, length), "key long, piece_hash long, skip long, strings long, first_doc long"
    )
    firsts = stored(firsts, "firsts")
    begin = F.col("start") + F.col("skip")
    parts = (
        places.join(firsts, ["key", "piece_hash"])
        .where("first_doc < doc_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct(begin.alias("start"), (begin + F.col("strings") + length - 1).alias("stop"))).alias("spans"))
    )
    return parts.unionByName(copies.select("doc_id", "text_hash", whole.alias("spans")).distinct())


def split_by_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``docs`` that may have spans, with those of :func:`repeated_spans` as column ``_repeated``, and all others as they are.

    A bitmap of fixed size tells which documents surely have none; their
    texts are not shuffled. The first table has few such documents, with null.
    """
    spans = stored(spans, "spans")
    cell, has_spans = _may_be_among(spans, "doc_id")
    marked = F.arrow_udf(has_spans, "boolean")(cell(docs[id_col].cast("long")))
    some = docs.where(marked)
    key = (some[id_col].cast("long") == spans["doc_id"]) & (F.xxhash64(some[text_col]) == spans["text_hash"])
    joined = some.join(spans, key, "left").select(*[some[c] for c in docs.columns], spans["spans"].alias("_repeated"))
    return joined, docs.where(~marked)


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of :func:`repeated_spans` as column ``_repeated``, null where there are none."""
    some, others = split_by_spans(docs, spans, id_col, text_col)
    return some.unionByName(others.withColumn("_repeated", F.lit(None).cast(some.schema["_repeated"].dataType)))


def remove_repeated_text(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove strings of ``length`` bytes and more that earlier documents have.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes; a cut may fall
    within a character).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (
        with_spans(texts, repeated_spans(texts, length))
        .select("doc_id", without_spans("text", "_repeated").alias("result"))
        .select("doc_id", "result.*")
    )
