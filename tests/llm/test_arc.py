import pytest

from meterbook.llm import arc

HTTP = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n"


def _archive(version: int, blocks: list[bytes]) -> bytes:
    """An archive of made-up pages."""
    first = f"{version} 0 test\n{' '.join(arc.URL_LINE[str(version)])}\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20200102030405 text/plain {len(first)}\n".encode() + first
    for k, block in enumerate(blocks):
        more = " 200 - - 0 t.arc" if version == 2 else ""
        out += f"\nhttp://example.org/{k} 192.0.2.1 20200102030405 text/html{more} {len(block)}\n".encode() + block
    return out


def test_payloads_survive_and_equal_ones_are_revisits(spark, scratch):
    payloads = [b"same", b"", b"a\r\n\r\nWARC/1.0\r\n\r\n", b"same", b"", b"\xff\x00" * 70_000, b"same"]
    blocks = [HTTP % k + p for k, p in enumerate(payloads)]
    archives = spark.createDataFrame([("a", bytearray(_archive(1, blocks[:4]))), ("b", bytearray(_archive(2, blocks[4:]))), ("c", bytearray())], "path string, content binary")
    for least, kept in ((0, {0: 6, 3: 6, 1: 4}), (1, {0: 6, 3: 6})):
        path = f"{scratch}/warc{least}"
        arc.write_warc(arc.read_arc(archives, "X-Number"), path, least)
        got = {r.number: r for r in arc.read_warc(spark, path).collect()}
        assert {k: r.original for k, r in got.items() if r.record_type == "revisit"} == kept
        for k, payload in enumerate(payloads):
            assert got[k].payload_digest == arc.payload_digest(payload) and got[k].date == "2020-01-02T03:04:05Z"
            assert k in kept or bytes(got[k].payload) == payload


def test_record_numbers_return_from_ids():
    assert [arc.record_number(arc.record_id(n)) for n in (0, 1, -5, 2**63 - 1, -(2**63))] == [0, 1, -5, 2**63 - 1, -(2**63)]


def test_urls_can_hold_spaces():
    content = _archive(2, [b"one", b"two"]).replace(b"example.org/0", b"example.org/a page 0")
    found = list(arc.arc_records(content))
    assert [(r.fields["url"], r.fields["ip"], r.block) for r in found] == [("http://example.org/a page 0", "192.0.2.1", b"one"), ("http://example.org/1", "192.0.2.1", b"two")]


def test_a_broken_archive_names_itself():
    with pytest.raises(arc.ArchiveError, match="broken.arc"):
        list(arc.arc_records(_archive(1, [b"whole"])[:-2], "broken.arc"))


def test_damaged_archives_keep_their_whole_records_and_are_listed(spark):
    # Deliberately broken copies of a made-up archive.
    whole = _archive(1, [b"one", b"two", b"three"])
    contents = {"whole": whole, "cut": whole[:-2], "unknown": _archive(1, [b"one"]).replace(b"1 0 test", b"7 0 test"), "noise": b"no archive", "empty": b""}
    archives = spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()] + [("none", None)], "path string, content binary")
    payloads = sorted(bytes(r.payload) for r in arc.read_arc(archives).collect())
    assert payloads == sorted([b"one", b"two", b"three", b"one", b"two"])
    listed = {r.path: r.records for r in arc.damaged_archives(archives).collect()}
    assert listed == {"cut": 2, "unknown": 0, "noise": 0}
