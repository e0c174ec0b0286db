"""Writing pages as WARC archives and reading archives back in parallel.

**Writing.**  Every page is one record.  Of pages with equal payloads the one
with the smallest id is a ``response``; the others are ``revisit`` records
that refer to it and carry no payload.  Spark's text writer joins the records,
so archives go to any storage that Spark can write.

**Reading.**  An archive is split over tasks at every occurrence of the record
magic, which may also stand inside a payload.  Each occurrence is a candidate
record whose length field names its successor.  Real records form a chain from
the beginning of the file; pointer jumping finds it, and candidates off the
chain are rejected.  Runs of candidates that follow each other without a gap
are one step of the chain.  Payloads that hold the magic are put together
again from their pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base32, as WARC digests are written."""
    digest = F.sha1(data)
    return F.concat(*[
        F.translate(F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0"), *BASE32_DIGITS)
        for at in range(1, 41, 5)])


def write_archives(spark: SparkSession, pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to uncompressed WARC files under ``path`` (which must not exist).

    A null payload is empty.  Payloads under ``min_revisit_bytes`` bytes are
    always written in full.  Rows that repeat an id with equal payloads are
    one response each; a row with a null id is a response without a name.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    records = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
        F.regexp_replace(F.coalesce(url_col, F.lit("")), "[\\r\\n]+", " ").alias("url"), payload.alias("payload"),
        sha1_base32(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = runtime.cut_lineage(
        records.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("order").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), spark, "warc/shared")
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("order") > F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(GAP))
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit(MAGIC), named("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.when(F.col("id").isNull(), "").otherwise(
            named("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">")))),
        F.when(F.col("revisit"), F.concat(
            named("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
            named("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        named("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                         "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", F.col("url")), named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        named("Content-Type", F.lit("application/http;msgtype=response")),
        named("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    (records.join(shared, "digest", "left").withColumn("revisit", F.coalesce(revisit, F.lit(False)))
     .withColumn("block", F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload")))
     .select(F.concat(head, "block").alias("value")).write.option("lineSep", GAP).text(path))


def field(head: Column, name: str, pattern: str = "([^\\r]*)") -> Column:
    """Value of a header field, or null."""
    return F.nullif(F.regexp_extract(head, f"(?im)^{name}:[ \\t]*{pattern}", 1), F.lit(""))


def parse_record(text: Column) -> dict[str, Column]:
    """Columns of a record from the text after its magic; ``length`` counts the record's bytes after the magic."""
    head = F.substring_index(text, GAP, 1)
    data, start = text.cast("binary"), F.octet_length(head) + len(GAP)
    size = F.try_to_number(field(head, "Content-Length", "(\\d+)"), F.lit("9" * 18)).cast("long")
    http = F.substring_index(F.substr(data, start + 1, size.cast("int")).cast("string"), GAP, 1)
    payload = F.substr(data, start + F.octet_length(http) + len(GAP) + 1,
                       (size - F.octet_length(http) - len(GAP)).cast("int"))
    kind = field(head, "WARC-Type")
    named = "<urn:page:([^>]*)>"
    return {
        "length": start + size + len(GAP),
        "id": field(head, "WARC-Record-ID", named), "url": field(head, "WARC-Target-URI"), "record_type": kind,
        "refers_to": field(head, "WARC-Refers-To", named),
        "payload_digest": F.when(kind == "revisit", field(head, "WARC-Payload-Digest", "sha1:(\\w+)"))
        .otherwise(sha1_base32(payload)),
        "payload_bytes": F.when(kind == "revisit", field(http, "Content-Length", "(\\d+)").cast("long"))
        .otherwise(F.octet_length(payload).cast("long")),
    }


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' text between magics, with the file split it came from and its place there."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.octet_length("value").cast("long").alias("bytes"),
        F.xxhash64("value").alias("mark"))


def locate(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Add each piece's byte offset ``at`` (that of the magic before it), from the lengths of all pieces before it."""
    step = F.col("bytes") + len(MAGIC)
    within = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    pieces = runtime.cut_lineage(
        pieces.withColumn("local", F.coalesce(F.sum(step).over(within), F.lit(0))), spark, "warc/pieces")
    splits = pieces.groupBy("file", "split").agg(F.sum(step).alias("total"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = runtime.cut_lineage(
        splits.select("file", "split", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")),
        spark, "warc/splits")
    return pieces.join(splits, ["file", "split"]).withColumn("at", F.col("base") + F.col("local") - len(MAGIC))


def follow_chain(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    """Keep the candidates that a chain of successors reaches from the beginning of their file."""
    by_split = Window.partitionBy("file", "split").orderBy("at")
    follows = F.coalesce(F.lag("next").over(by_split) == F.col("at"), F.lit(False))
    runs = candidates.withColumn("starts", (~follows).cast("int")).withColumn(
        "run", F.sum("starts").over(by_split)).drop("starts")
    runs = runtime.cut_lineage(
        runs.withColumn("jump", F.max_by("next", "at").over(Window.partitionBy("file", "split", "run"))),
        spark, "warc/runs")
    # A chain enters a run once and leaves it at its end, so only the places that chains can enter need following.
    entries = runs.select("file", F.col("jump").alias("at")).union(
        runs.select("file", F.lit(0).cast("long"))).distinct()
    hops = runtime.cut_lineage(runs.join(entries, ["file", "at"]).select("file", "at", "jump"), spark, "warc/hops")
    reached = hops.filter("at = 0").select("file", "at")
    while True:
        further = runtime.cut_lineage(
            reached.join(hops, ["file", "at"]).select("file", F.col("jump").alias("at")), spark, "warc/reached")
        if further.isEmpty():
            break
        reached = reached.unionAll(further)
        onward = hops.select("file", F.col("at").alias("jump"), F.col("jump").alias("beyond"))
        hops = runtime.cut_lineage(
            hops.join(onward, ["file", "jump"]).select("file", "at", F.col("beyond").alias("jump")), spark, "warc/hops")
    entered = runs.join(reached, ["file", "at"]).select("file", "split", "run", F.col("at").alias("entry"))
    return runs.join(entered, ["file", "split", "run"]).filter("at >= entry").drop("run", "jump", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``.

    ``id, url, record_type, refers_to, payload_digest, payload_bytes``: size and
    digest are those of the full payload, recomputed for responses and stated
    by revisits.  A record without a length ends its file's chain.
    """
    pieces = read_pieces(spark, path)
    located = locate(spark, pieces.withColumns(parse_record(F.col("value"))).drop("value"))
    candidates = located.filter("at >= 0").withColumn("next", F.col("at") + len(MAGIC) + F.col("length"))
    chain = runtime.cut_lineage(follow_chain(spark, candidates), spark, "warc/chain")
    columns = ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    whole = chain.filter("length <= bytes").select(*columns)
    cut = chain.filter("length > bytes").select("file", F.col("at").alias("record"), F.col("next").alias("end"))
    if cut.isEmpty():
        return whole
    parts = runtime.cut_lineage(
        candidates.select("file", "at", "bytes", "mark").join(cut, "file")
        .filter("at >= record AND at < end"), spark, "warc/parts")
    texts = pieces.join(parts.select("file", "bytes", "mark").distinct(), ["file", "bytes", "mark"]).select(
        "file", "bytes", "mark", "value").dropDuplicates(["file", "bytes", "mark"])
    joined = (parts.join(texts, ["file", "bytes", "mark"]).groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value")))
    return whole.unionByName(joined.select(*[c.alias(n) for n, c in parse_record(F.col("value")).items()
                                             if n in columns]))
