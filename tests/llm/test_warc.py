"""Pages round-trip through WARC archives, and only corrupted records are lost.

All records and their corruption are synthetic.
"""

import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.warc import GAP, read_warc, write_warc
from holdfast.llm.warc_records import Gap, Record, encode_record, recover_records
from holdfast.sources.tables import small_table
from tests.llm.corpora import by_id, generate_text, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [b"first", b"second WARC/1.0\r\n\x1f\x8b\x08 in the payload\r\n\r\n", b"third"]


def record(block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2031-01-01",
    }
    return encode_record(headers, block)


def salvaged(content: bytes, max_bytes: int = 1000) -> list[Record | Gap]:
    items = list(recover_records(io.BytesIO(content), max_bytes))
    byte_ranges = list(dict.fromkeys(item[:2] for item in items))
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(content),
    ]
    return items


def blocks(items: list[Record | Gap]) -> list[bytes]:
    return [item.block for item in items if isinstance(item, Record)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corruption_at_any_offset_does_not_affect_other_records(pack):
    first, second, third = (pack(record(block)) for block in BLOCKS)
    assert blocks(salvaged(first + second + third)) == BLOCKS
    for offset in range(len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        for corrupted in (flipped, second[:offset], second[offset + 1 :]):
            assert blocks(salvaged(first + corrupted + third)) in (BLOCKS, BLOCKS[::2])


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk" * 5000, "no version line"),
        (record(b"block").replace(b"block\r", b"black\r"), "block digest differs"),
        (
            record(b"block").replace(b"h: 5", b"h: 50"),
            "block does not end at its length",
        ),
        (record(b"block").replace(b"h: 5", b"h: -5"), "unreadable length"),
        (record(b"block").replace(b"WARC-Date", b"Date"), "mandatory header missing"),
        (record(b"block")[:40], "malformed header"),
        (gzip.compress(record(b"block"))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(record(bytes(5000))), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failure_reason(damaged, reason):
    valid_record = record(b"sound")
    before, gap, after = salvaged(valid_record + damaged + valid_record)
    assert gap == Gap(len(valid_record), len(valid_record) + len(damaged), reason)
    assert before.block == after.block == b"sound"


def test_reads_single_member_gzip_file_with_folded_header():
    content = record(b"a").replace(
        b"<urn:x>", b"<urn:x>\r\nNote: one\r\n\ttwo"
    ) + record(b"b")
    first, second = salvaged(gzip.compress(content))
    assert (first.headers["note"], first.block, second.block) == ("one two", b"a", b"b")


@pytest.mark.parametrize("held_bytes", [0, 1 << 22])
def test_corruption_within_gzip_member_does_not_affect_other_records(
    monkeypatch, held_bytes
):
    monkeypatch.setattr("holdfast.llm.warc_records._HELD_BYTES", held_bytes)
    first, second, third = map(record, BLOCKS)
    for offset in range(len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        for corrupted in (flipped, second[:offset], second[offset + 1 :]):
            content = first + corrupted + third
            gzip_items, plain_items = salvaged(gzip.compress(content)), salvaged(
                content
            )
            if corrupted.startswith(b"\x1f\x8b\x08"):
                # Gzip members do not nest, so inside one these magic bytes are just invalid data.
                plain_items[1] = plain_items[1]._replace(reason="no version line")
            assert [item[2:] for item in gzip_items] == [
                item[2:] for item in plain_items
            ]


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("following", [[], [b"next"]])
def test_truncated_gzip_member_yields_complete_records_exactly_once(level, following):
    member_blocks = [generate_text(20, n).encode() for n in range(4)]
    compressed = gzip.compress(b"".join(map(record, member_blocks)), level, mtime=0)
    trailing_members = b"".join(
        gzip.compress(record(block), mtime=0) for block in following
    )
    for offset in range(1, len(compressed)):
        decompressed = zlib.decompressobj(wbits=31).decompress(compressed[:offset])
        if len(decompressed) > len(record(member_blocks[0])):
            items = salvaged(compressed[:offset] + trailing_members)
            complete = [
                block for block in member_blocks if record(block) in decompressed
            ]
            nearly_complete = [
                block for block in member_blocks if block[:-8] in decompressed
            ]
            assert blocks(items) in (complete + following, nearly_complete + following)
            assert isinstance(items[-1 - len(following)], Gap)


def test_corrupt_gzip_member_yields_digest_verified_records():
    record_without_digest = record(b"b").replace(b"WARC-Block-Digest", b"Note")
    items = salvaged(
        gzip.compress(record(b"a") + record_without_digest + record(b"c"))[:-8]
        + bytes(8)
    )
    assert [item[-1] for item in items] == [
        b"a",
        "corrupt gzip member",
        b"c",
        items[1].reason,
    ]


def test_size_limit_applies_per_record_not_per_gzip_member():
    small_blocks = [b"%900d" % n for n in range(5000)]
    content = b"".join(
        map(record, [*small_blocks[:9], bytes(50_000), *small_blocks[9:]])
    )
    items = salvaged(gzip.compress(content))
    assert (blocks(items), items[9].reason) == (small_blocks, "oversized")


@pytest.mark.side_by_side
def test_corrupt_archive_yields_intact_records_and_gaps(spark, tmp_path):
    pages = [(n, f"https://example.org/{n}", generate_text(300, n)) for n in range(10)]
    write_warc(small_table(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    corrupt_range = sorted(
        read_warc(spark, str(file)).select("start", "end").collect()
    )[3]
    content = bytearray(file.read_bytes())
    content[corrupt_range.start + 100 : corrupt_range.start + 120] = bytes(20)
    file.write_bytes(content[:-5])
    rows = read_warc(spark, str(tmp_path)).collect()
    gaps = [(row.start, row.end) for row in rows if row.record_type == GAP]
    assert gaps == [corrupt_range, (rows[-1].start, len(content) - 5)]
    recovered_pages = [
        (row.url, row.payload.decode()) for row in rows if row.record_type != GAP
    ]
    assert recovered_pages == [page[1:] for page in pages if page[0] not in (3, 9)]


@pytest.mark.side_by_side
def test_edge_cases(strained, tmp_path):
    long_text = generate_text(300_000, "long")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://é/a b\r\nX: 1", long_text),
        (4, "u", long_text),
    ]
    rows += [(5, "u", "é"), (5, "u", "é"), (6, "u", "é"), (None, "u", "lost")]
    pages_df = small_table(strained, rows, PAGES_SCHEMA).withColumn(
        "payload", lit("mine")
    )
    output_dir = str(tmp_path / "a b%20c")
    files = write_warc(
        pages_df, output_dir, min_revisit_bytes=3, file_bytes=1
    ).collect()
    assert [file.records for file in files] == [1] * 6
    assert sum(f.bytes for f in files) == sum(
        f.stat().st_size for f in Path(output_dir).iterdir()
    )
    actual = by_id(
        read_warc(strained, output_dir).selectExpr("int(headers['page-id'])", "*")
    )
    assert [n for n, row in actual.items() if row.record_type != "response"] == [4]
    assert actual[4].headers["warc-refers-to"] == actual[3].headers["warc-record-id"]
    assert (actual[4].payload, actual[4].payload_bytes) == (b"", len(long_text))
    assert (actual[3].url, actual[3].payload) == (
        "http://é/a%20b%0D%0AX:%201",
        long_text.encode(),
    )
    assert (actual[1].url, actual[1].payload) == ("urn:page:1", b"")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)
    assert write_warc(pages_df.limit(0), str(tmp_path / "none")).collect() == []
    assert read_warc(strained, str(tmp_path / "none")).collect() == []


@pytest.mark.side_by_side
def test_sample_pages_and_duplicates_round_trip(spark, sample_dir, tmp_path):
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    pages += [
        (-n, "u", html)
        for n, html in enumerate([None, "", pages[7][2], pages[7][2]], 1)
    ]
    small_table(spark, pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert (
        sorted(map(tuple, jobs.warc_round_trip(spark, str(tmp_path)).collect()))
        == expected
    )
