import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from rollbook.llm.warc import build_page_index, read_archives, write_archives
from rollbook.llm.warc_format import (
    CorruptRecordError,
    encode_record,
    parse_record,
    read_members,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
# These pages and all corrupt records below are synthetic test data.
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x00"
PAGES = [
    (1, "http://a.example/é x", "same"),
    (7, "http://b.example/\r\nWARC-Type: x", "same"),
    (3, None, "same"),
    (3, None, "same"),
    (None, "http://c.example/", "same"),
    (4, "", None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/", RECORD_LIKE_PAYLOAD),
    (-8, "http://f.example/", generate_text(0, 200_000)),
]


def make_resource_record(block: bytes, **headers) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    archive_dir = str(tmp_path / "web crawl")
    written_files = write_archives(
        make_corpus(spark, PAGES, PAGE_SCHEMA), archive_dir, file_bytes=1000
    ).collect()
    assert len(written_files) > 1 and sum(
        file.records for file in written_files
    ) == len(PAGES)

    records = read_archives(spark, archive_dir)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            n for n, _, other_html in PAGES if n and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert sorted(
        collect_sorted_rows(build_page_index(records).drop("url")), key=str
    ) == sorted(expected, key=str)
    stored_payloads = [
        bytes(row.payload).decode() for row in records.collect() if row.payload
    ]
    assert sorted(stored_payloads) == sorted({html for *_, html in PAGES if html})


def test_writes_deterministic_standard_gzip_archives(spark, tmp_path):
    for name, pages in {"one": PAGES, "other": PAGES[::-1]}.items():
        captured_at = datetime(2026, 5, 1, tzinfo=UTC)
        write_archives(
            make_corpus(spark, pages, PAGE_SCHEMA).coalesce(1),
            str(tmp_path / name),
            captured_at,
        )
    first, second = (
        {
            file.name: gzip.decompress(file.read_bytes())
            for file in (tmp_path / name).iterdir()
        }
        for name in ("one", "other")
    )
    assert first == second and all(
        content.startswith(b"WARC/1.1\r\n") for content in first.values()
    )
    with pytest.raises(FileExistsError):
        write_archives(make_corpus(spark, PAGES, PAGE_SCHEMA), str(tmp_path / "one"))


def test_empty_input_produces_no_records(spark, output):
    assert write_archives(make_corpus(spark, [], PAGE_SCHEMA), output).isEmpty()
    assert build_page_index(read_archives(spark, output)).isEmpty()


def test_reads_gzip_members_across_buffer_boundaries():
    members = [
        make_resource_record(Random(size).randbytes(size))
        for size in range(16_100, 16_400, 3)
    ]
    actual = list(read_members(io.BytesIO(b"".join(members)), 1 << 20))
    assert [member.length for member in actual] == [len(member) for member in members]
    assert [member.content for member in actual] == [
        gzip.decompress(member) for member in members
    ]


def test_reader_recovers_after_corrupt_records(spark, output):
    valid = make_resource_record(b"fine")
    random_record = make_resource_record(Random(0).randbytes(40_000))
    bit_flipped = (
        random_record[:20_000]
        + bytes([random_record[20_000] ^ 1])
        + random_record[20_001:]
    )
    bad_digest = gzip.compress(gzip.decompress(valid).replace(b"fine", b"fake"))
    parts = [
        valid,
        bit_flipped,
        valid,
        b"junk",
        bad_digest,
        make_resource_record(bytes(10**6)),
        valid,
        valid[:-5],
    ]
    Path(output).mkdir()
    Path(output, "damaged.warc.gz").write_bytes(b"".join(parts))

    records = read_archives(spark, output, max_record_bytes=100_000)
    rows = collect_sorted_rows(records, "offset", "length", "payload", "error")
    assert [row[1:3] for row in rows] == [
        (len(p), b"fine" if p == valid else None) for p in parts
    ]
    errors = [row[3] for row in rows if row[3]]
    expected_keywords = ("data", "header", "digest", "longer", "ends")
    assert all(
        keyword in error
        for keyword, error in zip(expected_keywords, errors, strict=True)
    )
    with pytest.raises(Exception, match="damaged.warc.gz at byte"):
        build_page_index(records).collect()


@pytest.mark.parametrize("length", [b"3", b"5", b"-4", b"four"])
def test_rejects_invalid_content_length(length):
    with pytest.raises(CorruptRecordError):
        parse_record(b"WARC/1.0\r\nContent-Length: %b\r\n\r\nfine\r\n\r\n" % length)


def test_parses_third_party_digests_and_folded_headers():
    def encode_and_parse(body):
        headers = {
            "content-type": "application/http;\r\n msgtype=response",
            "WARC-Payload-Digest": f"SHA-256:{hashlib.sha256(b'body').hexdigest()}",
        }
        member = make_resource_record(b"HTTP/1.1 200\r\nA: b\r\n\r\n" + body, **headers)
        return parse_record(gzip.decompress(member))

    assert encode_and_parse(b"body")[1:] == ({"a": "b"}, b"body")
    with pytest.raises(CorruptRecordError, match="payload"):
        encode_and_parse(b"else")
