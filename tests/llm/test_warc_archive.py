import gzip
import hashlib

from orgscope.llm.warc_archive import read_archive, write_archive

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_with_revisits_and_chunks(spark, tmp_path):
    long, twin = "é" * 123_456, "<p>same</p>" * 20
    rows = [(3, "http://a/x", twin), (1, "http://a/ y\r\nz", twin), (2, None, twin), (4, "http://b", long), (5, "http://c", None), (6, "http://c", ""),
            (7, "http://d", "short"), (8, "http://d", "short"), (9, "http://e", "\r\n\r\nWARC/1.1\r\n"), (None, "http://f", twin)]
    folder = str(tmp_path / "archive")
    manifest = write_archive(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), folder, chunk=1000)
    assert manifest.groupBy().sum("records").first()[0] == len(rows)
    chunks = read_archive(spark, folder, chunk=1000).collect()
    last = {r.page_id: r for r in chunks if r.is_last}
    for i, url, html in rows:
        payload = (html or "").encode()
        r = last[i]
        assert (r.payload_bytes, r.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if i in (2, 3) else ("response", None))
        own = sorted((c.chunk_no, c.data, c.digest) for c in chunks if c.page_id == i)
        if r.record_type == "response":
            assert b"".join(c[1] for c in own) == payload
            assert all(c[2] == hashlib.sha256(payload[:1000 * (c[0] + 1)]).hexdigest() for c in own)
            assert max(len(c[1]) for c in own) <= 1000
    assert last[1].url == "http://a/%20y%0D%0Az"
    for r in manifest.where("records > 0").collect():
        assert gzip.open(r.path).read().startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([], SCHEMA), folder)
    assert read_archive(spark, folder).collect() == []
