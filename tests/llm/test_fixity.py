"""Fixity audits of page archives with known damage, made for the test."""

import gzip

from pyspark.sql import functions as F

from ledgerframe.llm.warc_fixity import audit_replicas, read_archives, split_archive, unpacked, warc_records, write_archives

PAGES = [(i, f"http://example.com/{i}", "<p>page</p>" * (i * 37 % 900)) for i in range(300)] + [(None, None, None), (7, "http://example.com/7", None), (8, None, ""), (8, None, "")]


def test_only_damaged_records_are_found(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    records = warc_records(pages, 3, "2025-01-31T00:00:00Z").checkpoint()
    assert records.count() == len(PAGES)
    for rows in records.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("offset", F.length("record").alias("n"))))).collect():
        at = 0
        for offset, length in rows[1]:
            assert offset == at
            at += length
    assert audit_replicas(records, records).count() == 0
    keys = {(r.file, r.offset): r.page_id for r in records.collect()}
    changed = F.when(F.col("page_id") == 5, F.lit(b"x")).otherwise(F.col("record"))
    other = records.where(~F.coalesce(F.col("page_id").isin(100, 299), F.lit(False))).withColumn("record", changed)
    found = {keys[r.file, r.offset]: (r.hash is None, r.other_hash is None) for r in audit_replicas(records, other).collect()}
    assert found == {5: (False, False), 100: (False, True), 299: (False, True)}
    found = {keys[r.file, r.offset]: r.hash is None for r in audit_replicas(other, records).collect()}
    assert found == {5: False, 100: True, 299: True}
    assert audit_replicas(records, records.limit(0)).count() == len(PAGES)
    assert warc_records(pages.limit(0), 3, "2025-01-31T00:00:00Z").count() == 0


def test_archives_are_warc_files_and_give_back_their_records(spark, tmp_path):
    odd = [(900, "http://example.com/a b\r\nc", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\ny"), (901, "http://example.com/\u00e9", "\u00fc\r\n\r\n"), (902, "http://example.com/long", "z" * 9_000_000)]
    pages = spark.createDataFrame(PAGES + odd, "page_id long, url string, html string")
    records = warc_records(pages, 3, "2025-01-31T00:00:00Z")
    write_archives(records, str(tmp_path / "one"))
    files = sorted((tmp_path / "one").glob("file=*/part-*"))
    assert [f.parent.name for f in files] == ["file=0", "file=1", "file=2"]
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for f in files)
    found = read_archives(spark, str(tmp_path / "one"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, records.select(found.columns).collect()), key=str)
    write_archives(records.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_damaged_headers_hide_no_other_record():
    def record(body):
        return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)

    whole = [record(b"a" * n) for n in (5, 0, 40, 7)]
    starts = [sum(map(len, whole[:i])) for i in range(5)]
    assert list(split_archive(b"".join(whole))) == list(zip(starts, starts[1:], strict=False))
    for broken in (whole[1].replace(b"Length: 0", b"Length: 9"), whole[1].replace(b": 0", b": \x00"), bytes(len(whole[1]) - 4) + b"\r\n\r\n"):
        assert list(split_archive(b"".join([whole[0], broken, *whole[2:]]))) == list(zip(starts, starts[1:], strict=False))
    cut = b"".join(whole)[:-6]
    assert list(split_archive(cut)) == [*zip(starts[:3], starts[1:4], strict=True), (starts[3], len(cut))]
    assert list(split_archive(b"")) == []


def test_damaged_gzip_files_keep_what_lies_before_the_damage():
    whole = b"".join(b"%d " % (i * i) for i in range(90_000))
    packed = gzip.compress(whole)
    assert unpacked(packed) == unpacked(gzip.compress(whole[:999]) + gzip.compress(whole[999:])) == unpacked(whole) == whole
    half = len(packed) // 2
    for broken in (packed[:half], packed[:half] + bytes(4000) + packed[half + 4000 :]):
        found = unpacked(broken)
        assert found != whole and len(found) > len(whole) // 4 and found[: len(whole) // 4] == whole[: len(whole) // 4]
