import gzip
import hashlib

from courtside.llm import warc
from pyspark.sql import functions as F

BIG = "<p>repeated é</p>" * 20
PAGES = [(5, "http://a.example/x y", BIG), (3, "http://a.example/\r\nEvil: 1", BIG), (9, None, BIG), (1, "u", None), (2, "u", ""),
         (4, "u", "short"), (6, "u", "short"), (7, "u", "WARC/1.1\r\n\r\n" * 30), (8, "u", "x" * 300_000)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")


def test_round_trip_through_chosen_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 0)
    folder = str(tmp_path / "archives")
    index = warc.archive_pages(pages(spark).coalesce(2), folder)
    got = {r.record_id: r for r in warc.read_records(index, folder).collect()}
    for page_id, url, html in PAGES:
        refers = 3 if html == BIG and page_id > 3 else None
        assert got[page_id].refers_to == refers
        assert got[page_id].record_type == ("revisit" if refers else "response")
        assert got[page_id].payload == (None if refers else (html or "").encode())
        assert got[page_id].url == (url and url.replace("\r", "%0D").replace("\n", "%0A").replace(" ", "%20"))
    digests = {r.record_id: r.digest for r in index.collect()}
    assert digests == {p: hashlib.sha256((h or "").encode()).hexdigest() for p, _, h in PAGES}
    some = warc.read_records(index.where(F.col("record_id").isin(8, 4)), folder)
    assert sorted(r.record_id for r in some.collect()) == [4, 8]


def test_archives_are_plain_warc_files(spark, tmp_path):
    index = warc.archive_pages(pages(spark).coalesce(1), str(tmp_path)).orderBy("archive", "offset").collect()
    ends = {}
    for row in index:  # members follow each other without gaps
        assert row.offset == ends.get(row.archive, 0)
        ends[row.archive] = row.offset + row.length
    for name, end in ends.items():
        data = (tmp_path / name).read_bytes()
        assert len(data) == end
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_neighbouring_reads_are_joined():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 100_000, 5), ("b", 100_005, 5), ("b", 100_010, warc.READ_BYTES)]
    reads = [(a, s, e, len(i)) for a, s, e, i in warc.coalesced(places)]
    assert reads == [("a", 0, 20, 2), ("a", 100_000, 100_005, 1), ("b", 100_005, 100_010, 1),
                     ("b", 100_010, 100_010 + warc.READ_BYTES, 1)]


def test_empty_table_and_repeated_rows(spark, tmp_path):
    assert warc.archive_pages(pages(spark, []), str(tmp_path)).count() == 0
    index = warc.archive_pages(pages(spark, [PAGES[0], PAGES[0], PAGES[1]]), str(tmp_path))
    assert sorted((r.record_id, r.refers_to) for r in index.collect() if r.refers_to) == [(5, 3), (5, 3)]


def brute(rows):
    """What must be read back of ``page_id, html`` rows, straight from the rule."""
    payload = [(i, (h or "").encode()) for i, h in rows]
    first = {}
    for i, p in payload:
        if i is not None and len(p) >= 100:
            first[p] = min(i, first.get(p, i))
    refers = lambda i, p: first[p] if i is not None and first.get(p, i) < i else None
    return sorted(((i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if refers(i, p) is not None else "response", refers(i, p))
                   for i, p in payload), key=str)


def test_missing_and_clashing_ids_lose_nothing(spark, tmp_path):
    rows = [(None, BIG), (None, "x"), (7, BIG), (7, "other " * 50), (8, BIG), (8, "other " * 50), (8, "short"), (9, None), (9, None),
            (6, "once " * 50)]
    folder = str(tmp_path / "a folder")
    index = warc.archive_pages(pages(spark, [(i, "u", h) for i, h in rows]), folder)
    records = warc.read_records(index, folder)
    assert sorted((tuple(r) for r in warc.described(records).collect()), key=str) == brute(rows)
    stored = {r.payload for r in records.collect()}
    assert stored - {None} == {(h or "").encode() for _, h in rows}


def test_given_pages_come_back_whole_from_many_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 10_000)
    source = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html")
    got = warc.archived_pages(spark, sf0001).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted((tuple(r) for r in got), key=str) == brute([tuple(r) for r in source.collect()])
    folder = warc.run_dir(spark, "many")
    index = warc.archive_pages(source.withColumn("url", F.lit("u")), folder)
    assert warc.read_records(index, folder).select(F.spark_partition_id()).distinct().count() > 3
