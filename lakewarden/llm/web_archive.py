"""Web archives (WARC): writing pages once each, and reading back only real records.

A payload may contain anything, even the first line of a record. So the reader
notes for every such line where the record it would begin ends. From the start
of the file, following these links by pointer jumping reaches exactly the
records that the writer made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.llm.common import attach_groups, stored

MAGIC = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
#: Payloads below this size are always written in full.
REVISIT_BYTES = 1000
#: A revisit of an equal payload, as the WARC standard names it.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads the largest id has null, and the others name it."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    keyed = pages.withColumn("__payload", F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload, 256)))
    groups = stored(keyed.where("__payload is not null").groupBy("__payload").agg(
        F.count("*").alias("n"), F.max(id_col).alias("first")).where("n > 1"), "archive-groups")
    spread = F.xxhash64(id_col)
    # Payloads that no group can claim get a key of their own instead of null.
    keyed = keyed.withColumn("__payload", F.coalesce("__payload", F.concat(F.lit("-"), spread.cast("string"))))
    found = attach_groups(keyed, groups, ["__payload"], "n", "first", spread)
    return found.select(*[found[c] for c in pages.columns],
                        F.when(F.col("first") != F.col(id_col), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload_col: str, path: str,
                   date: str = "1970-01-01T00:00:00Z", file_records: int = 5_000) -> None:
    """Write one record for each page into gzip-compressed archives below ``path``.

    Null payloads are empty. White space and control characters leave the URL,
    as they would end the line. Repeated rows are written as often as they occur.
    """
    rows = with_revisits(pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload")), "id", "payload")
    payload = F.coalesce("payload", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1(payload),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"),
                                 F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    (rows.select(F.concat(header, block).alias("record")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path))


def archive_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, piece, value): archives cut at every line that could begin a record, stored once.

    Each value is what follows such a line. Spark streams the files, so a task
    holds one piece at a time however large an archive is.
    """
    return stored(spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value"), "archive-pieces")


def _header() -> Column:
    return F.substring_index("value", BLANK_LINE, 1)


def _field(name: str, value: str = r"[^\r\n]*") -> Column:
    """A field of the record's header, or null where it is missing or empty."""
    return F.nullif(F.trim(F.regexp_extract(_header(), rf"(?im)^{name}: *({value})", 1)), F.lit(""))


def _block_bytes() -> Column:
    return _field("Content-Length", r"[0-9]{1,18}(?=\s*$)").cast("long")


def nested_pieces(pieces: DataFrame) -> DataFrame:
    """(piece, record, place) of all pieces whose record was cut by lines inside its payload.

    ``record`` is the piece that the record begins with. Most candidates end
    where the next one begins. The others are jumps: each leads past some
    candidates to the next jump on its way. Pointer jumping from the start of
    each file finds the jumps that the writer made; its rounds grow with the
    logarithm of their number. A chain that breaks off raises ``ValueError``.
    """
    size, header = F.octet_length("value").cast("long"), F.octet_length(_header())
    narrow = pieces.select(
        "file", "block", "piece", size.alias("size"), F.col("value").endswith(BLANK_LINE).alias("closed"),
        F.when(header < size, header + _block_bytes() + 2 * len(BLANK_LINE)).alias("needs"))
    so_far = Window.partitionBy("file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Nothing stands before the first record.
    fits = F.when(F.col("end") == F.col("size") + len(MAGIC), F.col("size") == 0).otherwise(
        F.col("closed") & F.col("needs").eqNullSafe(F.col("size")))
    placed = stored(
        narrow.withColumn("end", F.sum(F.col("size") + len(MAGIC)).over(so_far)).withColumn("jumps", ~fits)
        .withColumn("turn", F.sum(F.col("jumps").cast("long")).over(so_far))
        .select("file", "piece", "end", "closed", "jumps", "turn", (F.col("end") - F.col("size") + F.col("needs")).alias("target")),
        "archive-places")

    ends = placed.where("closed").select("file", F.col("end").alias("target"), (F.col("turn") + 1).alias("next"))
    jumps = stored(placed.where("jumps").select("file", "turn", "piece", "target").join(ends, ["file", "target"], "left"),
                   "archive-jumps")
    reached = jumps.where("turn = 1").select("file", "turn")
    steps = jumps.where("next is not null").select("file", "turn", "next")
    while not steps.isEmpty():
        further = reached.join(steps, ["file", "turn"]).select("file", F.col("next").alias("turn"))
        reached = stored(reached.unionByName(further).distinct(), "archive-reached")
        after = steps.select("file", F.col("turn").alias("next"), F.col("next").alias("second"))
        steps = stored(steps.join(after, ["file", "next"]).select("file", "turn", F.col("second").alias("next")), "archive-steps")

    broken = jumps.where("next is null").join(reached, ["file", "turn"], "left_semi").select("file").first()
    if broken:
        raise ValueError(f"{broken.file}: the chain of records breaks off before the end of the file")
    made = jumps.join(reached.withColumn("made", F.lit(True)), ["file", "turn"], "left")
    latest = F.last(F.when(F.col("made"), F.struct("piece", "target")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("turn"))
    owners = stored(made.select("file", "turn", latest.alias("owner")), "archive-owners")
    return stored(placed.join(owners, ["file", "turn"]).where(F.col("end") <= F.col("owner.target")).select(
        "piece", F.col("owner.piece").alias("record"), F.col("end").alias("place")), "archive-nested")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, compressed or not.

    Missing fields are null, as is the payload of a revisit. An archive whose
    chain of records is broken raises ``ValueError``.
    """
    pieces = archive_pieces(spark, path)
    nested = nested_pieces(pieces)
    whole = pieces.where("value != ''").join(nested, "piece", "left_anti").select("value")
    parts = F.array_sort(F.collect_list(F.struct("place", "value")))
    joined = pieces.join(nested, "piece").groupBy("record").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), MAGIC).alias("value")).select("value")

    http = F.substring_index("value", BLANK_LINE, 2)
    begin = F.octet_length(http) + len(BLANK_LINE)
    end = F.octet_length(_header()) + len(BLANK_LINE) + _block_bytes()
    payload = F.substring(F.col("value").cast("binary"), begin + 1, F.greatest(F.lit(0), end - begin).cast("int"))
    stated = F.nullif(F.regexp_extract(http, r"(?is)\r\n\r\n.*?Content-Length: *([0-9]+)", 1), F.lit("")).cast("long")
    kind = _field("WARC-Type")
    return whole.unionByName(joined).select(
        F.regexp_replace(_field("WARC-Record-ID"), "[<>]", "").alias("record_id"), _field("WARC-Target-URI").alias("url"),
        kind.alias("record_type"), F.regexp_replace(_field("WARC-Refers-To"), "[<>]", "").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.coalesce(stated, F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(~kind.eqNullSafe(F.lit("revisit")), payload).alias("payload"))
