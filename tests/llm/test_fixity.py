"""Tests for WARC files and fixity audits. All pages and file corruption are synthetic."""

import gzip
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.llm.fixity import (
    MerkleTree,
    audit_archives,
    audit_replicas,
    find_suspect_extents,
)
from starloom.llm.warc import scan_warc, write_warc
from tests.llm.made_up import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: str, body: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Record-ID: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        record_id.encode(),
        len(body),
        body,
    )


UNCOMPRESSED_RECORDS = [
    make_warc_record(f"<{n}>", b"body\r\n\r\nWARC/1.0\r\n %d" % n) for n in range(4)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> SimpleNamespace:
    archive_dir = tmp_path_factory.mktemp("archive") / "the original"
    pages = [
        (n, f"https://example.org/{n}", generate_text(n, 1500)) for n in range(300)
    ]
    index = (
        write_warc(
            spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2), str(archive_dir)
        )
        .orderBy("file", "offset")
        .collect()
    )
    (archive_dir / "old").mkdir()
    (archive_dir / "old" / "plain.warc").write_bytes(b"".join(UNCOMPRESSED_RECORDS))
    return SimpleNamespace(
        folder=archive_dir, index=index, tree=MerkleTree.build(spark, str(archive_dir))
    )


@pytest.fixture
def mirror(archive, tmp_path) -> Path:
    return shutil.copytree(archive.folder, tmp_path / "mirror")


def corrupt_byte(path: Path, offset: int) -> None:
    data = bytearray(path.read_bytes())
    data[offset] ^= 0xFF
    path.write_bytes(data)


def test_edge_case_pages_are_written_as_valid_warc_records(spark, tmp_path):
    pages = [(1, "a\r\nb c", "é\r\n\r\nWARC/1.1\r\n")] * 2 + [
        (None, None, None),
        (2, "u", "long " * 2_000_000),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).selectExpr(
        "*", "1 as record", "2 as body", "3 as name"
    )
    bodies = []
    for entry in write_warc(pages_df, str(tmp_path / "out")).collect():
        gzip_member = (tmp_path / "out" / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        header, _, rest = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        fields = dict(line.split(": ") for line in header.decode().split("\r\n")[1:])
        assert (
            fields["WARC-Record-ID"] == entry.record_id
            and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        bodies.append(rest[:-4].decode())
    assert sorted(bodies) == sorted(html or "" for _, _, html in pages)
    assert scan_warc(spark, str(tmp_path / "out")).filter("readable").count() == len(
        pages
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_extents_cover_each_byte_once_regardless_of_split_size(spark, tmp_path):
    parts = [
        b"noise" * 40,
        UNCOMPRESSED_RECORDS[0],
        gzip.compress(UNCOMPRESSED_RECORDS[1]),
        b"\x1f\x8b\x08" * 99,
        UNCOMPRESSED_RECORDS[2],
        UNCOMPRESSED_RECORDS[3][:-9],
    ]
    (tmp_path / "torn.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc.gz").touch()
    unsplit_extents, split_extents = (
        scan_warc(spark, str(tmp_path), split_size).orderBy("offset").collect()
        for split_size in (1 << 20, 70)
    )
    assert unsplit_extents == split_extents and [
        extent.length for extent in unsplit_extents
    ] == [len(part) for part in parts]
    assert [extent.record_id for extent in unsplit_extents] == [
        None,
        "<0>",
        "<1>",
        None,
        "<2>",
        None,
    ]


def test_identical_replicas_have_same_root_and_no_suspect_extents(
    spread_spark, archive, mirror
):
    tree = MerkleTree.build(spread_spark, mirror.as_uri())
    assert tree.root() == archive.tree.root() is not None
    assert find_suspect_extents(
        [MerkleTree(spread_spark, archive.tree.folder), tree]
    ).isEmpty()


def test_audit_locates_corruption_by_traversing_only_mismatched_subtrees(
    spark, archive, mirror
):
    first, middle, last = (archive.index[i] for i in (0, 100, -1))
    corrupt_byte(mirror / first.file, 0)
    corrupt_byte(mirror / middle.file, middle.offset + middle.length // 2)
    with open(mirror / last.file, "r+b") as file:
        file.truncate(last.offset)
    corrupt_byte(mirror / "old" / "plain.warc", 2 * len(UNCOMPRESSED_RECORDS[0]) - 5)
    trees = {"original": archive.tree, "mirror": MerkleTree.build(spark, str(mirror))}
    assert set(audit_replicas(trees).collect()) == {
        ("mirror", *first, "unreadable"),
        ("mirror", *middle, "unreadable"),
        ("mirror", *last, "missing"),
        (
            "mirror",
            "old/plain.warc",
            len(UNCOMPRESSED_RECORDS[0]),
            len(UNCOMPRESSED_RECORDS[1]),
            "<1>",
            "altered",
        ),
    }
    assert (
        find_suspect_extents(list(trees.values())).filter("replica = 0").count()
        < len(archive.index) / 4
    )


def test_majority_vote_overrides_first_replica(spark, archive, mirror):
    corrupted_records = [
        UNCOMPRESSED_RECORDS[0].replace(b"body", b"BODY"),
        UNCOMPRESSED_RECORDS[1],
        b"!",
        *UNCOMPRESSED_RECORDS[2:],
    ]
    (mirror / "old" / "plain.warc").write_bytes(b"".join(corrupted_records))
    trees = {
        "mirror": MerkleTree.build(spark, str(mirror)),
        "second": archive.tree,
        "third": archive.tree,
    }
    findings = (
        audit_replicas(trees)
        .orderBy("offset")
        .select("replica", "record_id", "finding")
        .collect()
    )
    shifted_findings = [
        ("<2>", "unreadable"),
        ("<2>", "unexpected"),
        ("<3>", "moved"),
        ("<3>", "unexpected"),
    ]
    assert findings == [
        ("mirror", *finding) for finding in [("<0>", "altered"), *shifted_findings]
    ]


def test_empty_archive_reports_all_records_missing(spark, archive, tmp_path):
    assert write_warc(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    empty_tree = MerkleTree.build(spark, str(tmp_path / "none"))
    findings = (
        audit_replicas({"empty": empty_tree, "original": archive.tree})
        .groupBy("replica", "finding")
        .count()
    )
    assert empty_tree.root() is None and findings.collect() == [
        ("empty", "missing", len(archive.index) + len(UNCOMPRESSED_RECORDS))
    ]


def test_audit_archives_compares_directories(spark, tmp_path):
    for name, records in {
        "whole": UNCOMPRESSED_RECORDS,
        "short": UNCOMPRESSED_RECORDS[:3],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(b"".join(records))
    [finding] = audit_archives(
        spark, (str(tmp_path / "whole"), str(tmp_path / "short"))
    ).collect()
    assert (finding.replica, finding.record_id, finding.finding) == (
        str(tmp_path / "short"),
        "<3>",
        "missing",
    )
