"""Test WARC round trips and replica audits. All pages and corruption are synthetic."""

import gzip
import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from orderloom.llm.fixity import audit_replica, build_merkle_tree, get_root_digest
from orderloom.llm.warc import read_records, scan_records, write_pages
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import bag, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1)


def make_uncompressed_record(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:\r\n  %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [(i, f"http://site.test/{i}", generate_prose(i, 400)) for i in range(600)],
    )
    write_pages(pages.coalesce(1), archive_dir, CAPTURED_AT, file_bytes=200_000)
    (archive_dir / "plain.warc").write_bytes(
        make_uncompressed_record(b"first") + make_uncompressed_record(b"second")
    )
    return archive_dir, build_merkle_tree(spark, archive_dir)


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_record = make_uncompressed_record(b"inner").decode()
    long_text = generate_prose(1, 200_000)
    pages = [
        (1, "http://a.test/x y\r\nZ: é", nested_record),
        (None, None, None),
        (2, "", long_text),
        (3, "u", "é"),
        (3, "u", "é"),
    ]
    assert (
        write_pages(
            with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages), "file"),
            tmp_path,
            CAPTURED_AT,
        )
        == 5
    )
    fields = "headers['page-id']", "headers['warc-target-uri']", "string(block)"
    assert bag(read_records(spark, tmp_path).selectExpr(*fields)) == Counter(
        [
            ("1", "http://a.test/x%20y%0D%0AZ:%20é", nested_record),
            (None, "about:blank", ""),
            ("2", "about:blank", long_text),
        ]
        + [("3", "u", "é")] * 2
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_pages(make_df(spark, PAGE_SCHEMA, pages), tmp_path, CAPTURED_AT)


def test_scan_resumes_after_corruption_and_covers_every_byte():
    valid_record = gzip.compress(make_uncompressed_record(b"sound"))
    data = (
        b"junk"
        + valid_record
        + valid_record[:-3]
        + make_uncompressed_record(b"plain")
        + valid_record[:20]
    )
    records = list(scan_records(data))
    assert [record.block for record in records] == [
        None,
        b"sound",
        None,
        b"plain",
        None,
    ]
    assert (
        b"".join(
            data[record.offset : record.offset + record.length] for record in records
        )
        == data
    )


def test_audit_reports_exactly_the_corrupted_records(spark, archive, tmp_path):
    archive_dir, trusted_tree = archive
    replica = shutil.copytree(archive_dir, tmp_path / "replica")
    intact_tree = build_merkle_tree(spark, replica)
    assert (
        get_root_digest(intact_tree) == get_root_digest(trusted_tree)
        and audit_replica(trusted_tree, intact_tree).isEmpty()
    )

    bit_flipped, truncated, emptied, *_ = sorted(replica.iterdir())
    offsets = {
        path: [record.offset for record in scan_records(path.read_bytes())]
        for path in (bit_flipped, truncated, emptied)
    }
    data = bytearray(bit_flipped.read_bytes())
    data[offsets[bit_flipped][70] + 100] ^= 1
    bit_flipped.write_bytes(data)
    truncated.write_bytes(truncated.read_bytes()[: offsets[truncated][-2] + 10])
    emptied.write_bytes(b"")
    (replica / "plain.warc").write_bytes(
        make_uncompressed_record(b"first") + make_uncompressed_record(b"sekond")
    )
    (replica / "stray.warc").write_bytes(make_uncompressed_record(b"stray"))
    corrupted_tree = build_merkle_tree(spark, replica)

    # Inject a wrong leaf digest under a matching parent to verify that the audit skips matching subtrees.
    tampered_digest = when(
        (col("level") == 6) & (col("node") == f"{bit_flipped.name}/0"), "wrong"
    ).otherwise(col("digest"))
    assert bag(
        audit_replica(
            trusted_tree, corrupted_tree.withColumn("digest", tampered_digest)
        ),
        "file",
        "offset",
        "finding",
    ) == Counter(
        [
            (bit_flipped.name, offsets[bit_flipped][70], "unreadable"),
            (truncated.name, offsets[truncated][-2], "unreadable"),
        ]
        + [
            (truncated.name, offsets[truncated][-1], "missing"),
            *[(emptied.name, offset, "missing") for offset in offsets[emptied]],
        ]
        + [
            ("plain.warc", len(make_uncompressed_record(b"first")), "altered"),
            ("stray.warc", 0, "unexpected"),
        ]
    )


def test_empty_archive_has_no_root_digest_or_findings(spark, tmp_path):
    assert (
        write_pages(make_df(spark, PAGE_SCHEMA, []), tmp_path / "empty", CAPTURED_AT)
        == 0
    )
    tree = build_merkle_tree(spark, tmp_path / "empty")
    assert get_root_digest(tree) is None and audit_replica(tree, tree).isEmpty()
