"""ARC parsing and the WARC round trip. All archives here are made up."""

import pytest
from pyspark.sql import functions as F

from officina.llm import web_archive as wa
from officina.session import fresh_dir, materialize


def _arc(version, records):
    line = wa.ARC_FIELDS[version]
    about = f"{version} 0 Test\n{' '.join(line)}\n".encode()
    more = b"" if version == "1" else b" 200 - - 0 x.arc"
    parts = [b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s" % (more, len(about), about)]
    for url, date, body in records:
        parts.append(f"{url} 1.2.3.4 {date} text/html".encode() + more + b" %d\n" % len(body) + body)
    return b"\n".join(parts) + b"\n"


RECORDS = [
    ("http://a/", "20200102030405", b"HTTP/1.1 200 OK\r\nX-N: 1\r\n\r\nsame"),
    ("http://b/with space", "2020", b"HTTP/1.1 200 OK\r\nX-N: 2\r\n\r\nsame"),
    ("http://c/", "undated", b"HTTP/1.1 200 OK\r\nX-N: 3\r\n\r\n"),
    ("http://d/", "20201301000000", b"HTTP/1.1 200 OK\r\nX-N: 4\r\n\r\nhttp://x 1.2.3.4 2020 text/html 5\nWARC/1.1\r\n\r\n"),
    ("dns:e", "20200101000000", b"plain \xff\x00 bytes\n\n"),
    ("http://f/", "20200101000000", b"HTTP/1.1 200 OK\r\nX-N: 6\r\n\r\nsame"),
]


@pytest.mark.parametrize("version", ["1", "2"])
def test_records_come_by_declared_length(version):
    found = list(wa.captures_of("x.arc", _arc(version, RECORDS)))
    assert [f["url"] for f in found] == [r[0] for r in RECORDS]
    assert [f["http_head"].encode() + f["payload"] for f in found[:4]] == [r[2] for r in RECORDS[:4]]
    assert found[4]["payload"] == RECORDS[4][2]
    assert [f["date"] for f in found[:4]] == ["2020-01-02T03:04:05Z", "2020-01-01T00:00:00Z",
                                              "2001-02-03T04:05:06Z", "2001-02-03T04:05:06Z"]
    assert len({f["record_id"] for f in found}) == len(found)


def test_warc_round_trip_with_revisits(spark):
    archives = spark.createDataFrame([("/in/x.arc", _arc("1", RECORDS)), ("/in/y.arc", _arc("2", RECORDS[:1]))],
                                     "path string, content binary")
    captures = materialize(wa.convert_arc(archives), "test_captures")
    number = F.regexp_extract("http_head", r"X-N: (\d+)", 1).try_cast("int")
    for min_bytes, responses in ((0, 4), (5, 7)):
        folder = fresh_dir(spark, "test_warc")
        wa.write_warc(wa.mark_revisits(captures, number, min_bytes), folder)
        rows = wa.read_warc(spark, folder).collect()
        assert len(rows) == 7 and sum(r.record_type != "revisit" for r in rows) == responses
        by_id = {r.record_id: r for r in rows}
        for r in rows:
            if r.record_type == "revisit":
                assert "X-N: 6" in by_id[r.refers_to].http_head
                assert (r.payload_bytes, r.payload_digest) == (4, wa.sha1_base32(b"same"))
    empty = wa.mark_revisits(captures.limit(0), number)
    wa.write_warc(empty, folder := fresh_dir(spark, "test_warc"))
    assert wa.read_warc(spark, folder).count() == 0


def test_broken_length_is_an_error():
    with pytest.raises(ValueError):
        list(wa.captures_of("x", b"http://a 1.2.3.4 2020 text/html many\nabc"))


def test_headers_keep_their_bytes_and_line_ends(spark):
    heads = [b"HTTP/1.0 200 OK\nX-Name: caf\xe9\n\n", b"HTTP/1.0 200 OK\r\nX-Name: caf\xc3\xa9\r\n\r\n",
             b"HTTP/1.0 200 OK\n\r\n", b"HTTP/1.0 204 cut off"]
    bodies = [b"\x00\xff\r\n\r\n\n\n", b"\n\nx", b"\r\n\r\n", b""]
    content = _arc("1", [(f"http://{i}/", "2020", h + b) for i, (h, b) in enumerate(zip(heads, bodies))])
    content = content.replace(b"http://1/ ", b"http://1/\xe9\xc3\xa9 ")
    found = list(wa.captures_of("x", content))
    assert [(f["http_head"].encode("latin-1"), f["payload"]) for f in found] == list(zip(heads, bodies))
    assert found[1]["url"] == "http://1/%E9é"
    # Archives of one name in two folders stay apart.
    archives = spark.createDataFrame([("/a/x.arc", content), ("/b/x.arc", content)], "path string, content binary")
    rows = wa.arc_to_warc(archives, fresh_dir(spark, "test_heads"), F.lit(1)).collect()
    assert len({r.record_id for r in rows}) == len(rows) == 8
    assert sorted(r.http_head.encode("latin-1") for r in rows) == sorted(heads * 2)
    assert sum(r.record_type == "revisit" for r in rows) == 4


@pytest.mark.parametrize("version", ["1", "2"])
@pytest.mark.parametrize("damage", [b"", b"7", b"x", b"999999999"])
def test_a_damaged_record_costs_no_other_one(spark, version, damage):
    """The length of the third record is cut, wrong, no number or far too large."""
    records = [(f"http://{i}/", "20200101000000", b"HTTP/1.1 200 OK\r\n\r\n" + b"line %d\n" % i * 9) for i in range(6)]
    whole, length = _arc(version, records), b" %d\n" % len(records[2][2])
    at = whole.index(length, whole.index(b"http://2/"))
    broken = whole[:at] + (b" " + damage if damage else b"") + b"\n" + whole[at + len(length):]
    found = list(wa.captures_of("x", broken))
    others = {f["url"]: f["http_head"].encode() + f["payload"] for f in found}
    assert all(others[url] == body for url, _, body in records if url != "http://2/")
    assert sum(f["payload"].count(b"line 2") for f in found) == 9
    archives = spark.createDataFrame([("x", broken)], "path string, content binary")
    rows = wa.arc_to_warc(archives, fresh_dir(spark, "test_damage"), F.lit(1)).collect()
    assert sorted((r.url or "", r.payload_digest) for r in rows) == sorted(
        (f["url"] or "", f["payload_digest"]) for f in found)
