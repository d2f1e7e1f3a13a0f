"""Fixity audit of web archives: find corrupt records by comparing hash trees.

Every WARC record has a digest. The records of an archive that start within
one range of ``RANGE`` bytes are hashed in offset order into a leaf, every
``FANOUT`` neighbouring nodes into a parent, up to one root per archive. Two
replicas with equal roots are equal. Where roots differ, only the children of
differing nodes are compared, down to the records themselves, so a few corrupt
records in a large archive cost a few comparisons on every level.

Only digests are ever shuffled, never record bodies, and everything is plain
DataFrame work. A node's children are bounded in number, so no task collects
more than that.

Defined cases: a record that one replica lacks is ``missing`` or ``extra``, as
is everything in an archive that only one has. A null record counts as empty.
Identical repeated rows count once. Rows without an archive or an offset
can't be placed and are ignored, as are other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

RANGE, FANOUT = 1 << 16, 16
#: Uncompressed bytes after which a new archive file is begun, on average.
ARCHIVE_BYTES = 1 << 24


def warc_record(record_id: Column, url: Column, body: Column) -> Column:
    """A web page as the bytes of a WARC response record."""
    body = F.coalesce(body, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.encode(F.concat(head, body, F.lit("\r\n\r\n")), "UTF-8")


def record_index(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Archive, offset and digest of every page's record, in id order within an archive.

    Pages are spread over archives by a hash of their id, so that an archive
    holds about ``ARCHIVE_BYTES``. Returns ``record_id, archive, offset, size, digest``.
    """
    record = warc_record(F.col(id_col), F.col(url_col), F.col(body_col))
    hashed = stored(
        pages.select(F.col(id_col).cast("long").alias("record_id"), F.octet_length(record).cast("long").alias("size"), _digest(record)),
        "records",
    )
    total = hashed.agg(F.sum("size")).first()[0] or 0
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("archive", F.pmod(F.xxhash64("record_id"), F.lit(total // ARCHIVE_BYTES + 1))).withColumn(
        "offset", F.coalesce(F.sum("size").over(before), F.lit(0))
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(value, F.lit(b"")), 256)).alias("digest")


def _parents(children: DataFrame, position: str, width: int) -> DataFrame:
    """Nodes over runs of ``width`` positions, hashed from their children in order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(position).alias("at"), "digest")))
    joined = F.array_join(F.transform(ordered, lambda c: F.concat(c["at"].cast("string"), F.lit(":"), F.hex(c["digest"]))), " ")
    return children.groupBy("archive", F.floor(F.col(position) / width).alias("node")).agg(_digest(F.encode(joined, "UTF-8")))


def _differing(ours: DataFrame, theirs: DataFrame, position: str) -> DataFrame:
    """Positions whose digests differ or that one side lacks."""
    both = ours.alias("a").join(theirs.alias("b"), ["archive", position], "full").where("not (a.digest <=> b.digest)")
    return both.select("archive", position, F.col("a.digest").alias("expected"), F.col("b.digest").alias("found"))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the primary copy.

    Both sides have ``archive, offset, digest`` (see ``record_index``).
    Returns ``archive, offset, status`` (``changed``, ``missing`` or
    ``extra``), ``expected`` and ``found`` digests as hex.
    """
    sides = [
        stored(side.select("archive", "offset", "digest").where("archive is not null and offset is not null").distinct(), "digests")
        for side in (primary, replica)
    ]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // RANGE
    levels = [[stored(_parents(side, "offset", RANGE), "nodes") for side in sides]]
    while last:
        levels.append([_parents(side, "node", FANOUT) for side in levels[-1]])
        last //= FANOUT
    suspects = _differing(*levels.pop(), "node")
    while levels:
        children = [
            side.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(
                suspects.select("archive", F.col("node").alias("parent")), ["archive", "parent"], "left_semi"
            )
            for side in levels.pop()
        ]
        suspects = _differing(*children, "node")
    records = [
        side.withColumn("node", F.floor(F.col("offset") / RANGE)).join(suspects.select("archive", "node"), ["archive", "node"], "left_semi")
        for side in sides
    ]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return _differing(*records, "offset").select(
        "archive", "offset", status.alias("status"), F.hex("expected").alias("expected"), F.hex("found").alias("found")
    )
