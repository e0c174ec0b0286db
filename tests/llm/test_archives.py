"""WARC archives: exact round trips, also where payloads hold records themselves."""

from __future__ import annotations

import base64
import hashlib

from civicdata.llm.warc import MAGIC, read_archives, write_archives

INNER = (f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n")


def expected(rows):
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    found = {}
    for page_id, _, html in rows:
        data, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found[page_id] = (len(data), digest, "response" if origin == page_id else "revisit",
                          None if origin == page_id else origin)
    return found


def round_trip(spark, rows, path):
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    write_archives(spark, df.repartition(2), path)
    return [(int(r["id"]), (r["payload_bytes"], r["payload_digest"], r["record_type"],
                            r["refers_to"] and int(r["refers_to"]))) for r in read_archives(spark, path).collect()]


def test_magic_inside_payloads_is_rejected(spark, scratch_dir):
    payloads = ["plain", None, "", "é" * 500, MAGIC, MAGIC * 3 + "x", INNER, INNER * 4 + "tail", "a\r\n\r\nb\r\n\r\n",
                f"cut {INNER[:30]}", "plain", INNER]
    rows = [(i, f"http://example.com/{i}\r\nX: y", p) for i, p in enumerate(payloads * 12)]
    rows += [(1000 + i, None, f"{i}" * 400 + INNER) for i in range(40)]
    wanted = expected(rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (old, "2000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = round_trip(spark, rows, f"{scratch_dir}/archives-{size}")
            assert len(found) == len(rows) and dict(found) == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_no_pages(spark, scratch_dir):
    assert round_trip(spark, [], f"{scratch_dir}/none") == []
