"""Drop lines that many documents share, such as menus, notices and footers.

1. Texts are exploded into lines. A line's key ignores the case of A-Z and
   white space around it; only keys of some length count. Keys are kept as a
   128-bit hash with the line's position, so no later step moves their text.
2. Distinct documents are counted per key in two steps, first by key and
   document, then by key, so a line that a third of the documents have is
   counted by all tasks.
3. Lines whose key is common are looked up. Keys with more than a thousandth
   of all occurrences are at most a thousand and are broadcast; the others are
   joined by a shuffle, where none of them can crowd a task.
4. The positions to drop go back to their documents, which are put together
   again from the lines that stay.

Defined cases: a null or empty text is one empty line. The document with the
largest id keeps its lines, each of them if a line repeats within it. Rows that
share an id count as one document. Rows without an id count for nothing and
are kept whole. Other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

#: White space that is ignored around a line.
BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space around it and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _long_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Document, position and hashed key of every line that is long enough."""
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = lines.where(F.octet_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
    return keys.where(F.char_length("key") >= min_chars).select(
        "doc_id", "text_hash", "position", F.xxhash64("key").alias("key"), F.xxhash64(F.lit("second"), "key").alias("key2")
    )


def common_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Keys that at least ``min_docs`` documents have, with that number and the largest id among them."""
    return (
        lines.select("key", "key2", "doc_id")
        .distinct()
        .groupBy("key", "key2")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
    )


def _without(texts: pa.Array, positions: pa.Array) -> pa.Array:
    out = []
    for text, drop in zip(texts.to_pylist(), positions.to_pylist(), strict=True):
        lines = (text or "").split("\n")
        gone = set(drop or ())
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text or ""
        out.append({"n_lines": len(lines), "n_dropped": len(gone), "text": kept})
    return pa.array(out, pa.struct({"n_lines": pa.int64(), "n_dropped": pa.int64(), "text": pa.string()}))


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents without the lines that others share, but for the document with the largest id.

    A line is common if its key has at least ``min_chars`` characters and
    stands in at least ``min_docs`` documents. Returns one row per input row:
    ``doc_id, n_lines`` (before dropping), ``n_dropped`` and the remaining
    ``text``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    lines = stored(_long_lines(texts.where("doc_id is not null"), min_chars), "lines")
    common = stored(common_lines(lines, min_docs), "common-lines")
    share = (common.agg(F.sum("n_docs")).first()[0] or 0) / 1000
    key = ["key", "key2"]
    frequent = common.where(F.col("n_docs") > share)
    everywhere = lines.join(F.broadcast(frequent), key)
    elsewhere = lines.join(F.broadcast(frequent), key, "left_anti").join(common, key)
    dropped = (
        everywhere.unionByName(elsewhere)
        .where("doc_id < last_doc")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )
    same = (texts["doc_id"] == dropped["doc_id"]) & (texts["text_hash"] == dropped["text_hash"])
    found = texts.join(dropped, same, "left").select(texts["doc_id"], texts["text"], "positions")
    result = F.arrow_udf(_without, "n_lines long, n_dropped long, text string")("text", "positions")
    return found.select("doc_id", result.alias("result")).select("doc_id", "result.*")
