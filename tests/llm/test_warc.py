"""Archives written and read back, and their records found by the index alone."""

import gzip
import hashlib

from membership_analytics.llm import warc
from membership_analytics.llm.warc import new_archive_folder, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark):
    long = "é<p>\r\n\r\n" * 300
    rows = [(i, f"http://x/{i}?q=a b\r\n", f"{i}" * (i * 40), None) for i in range(60)]
    rows += [(100, None, long, "x"), (107, "u", long, None), (103, "u", long, None), (1, "u", "short", None), (2, "v", "short", None), (200, "n", None, None), (201, "big", "z" * 3_000_000, None)]
    index = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), new_archive_folder(spark))
    found = read_archives(index).collect()
    expected = sorted((i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), 107 if i in (100, 103) else None) for i, _, h, _ in rows)
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == expected
    assert all((r.payload is None) == (r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    assert sorted(r.payload for r in found if r.payload is not None) == sorted((h or "") for i, _, h, _ in rows if i not in (100, 103))
    one = index.where("page_id = 7").first()
    with open(one.archive.removeprefix("file:"), "rb") as file:
        whole = gzip.decompress(file.read())
        file.seek(one.offset)
        assert gzip.decompress(file.read(one.length)) in whole
    assert [r.page_id for r in read_archives(index.where("page_id in (7, 9)")).orderBy("page_id").collect()] == [7, 9]


def test_large_archives_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 20_000)
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "sha2(cast(id AS string), 512) html", "'' digest")
    index = write_archives(pages, new_archive_folder(spark))
    found = read_archives(index)
    assert found.count() == 300
    assert found.rdd.getNumPartitions() == sum(r.length for r in index.collect()) // 20_000 + 1 > 2


def test_empty_table(spark):
    index = write_archives(spark.createDataFrame([], SCHEMA), new_archive_folder(spark))
    assert read_archives(index).collect() == []
