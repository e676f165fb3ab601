"""Test WARC round trips and fixity audits of replicas with simulated corruption."""

from __future__ import annotations

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from riskloom import cli
from riskloom.llm import queries
from riskloom.llm.fixity import audit_replicas, write_merkle_trees
from riskloom.llm.warc import read_archives, iter_record_spans, write_archives
from riskloom.runtime import create_local_frame
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_rows


def make_record(record_id: int, body: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d" % (
        record_id,
        len(body),
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, body)


RECORDS = [
    make_record(100 + index, bytes([index % 26 + 97]) * 9000) for index in range(300)
]
FILE, SIZE = b"".join(RECORDS), len(RECORDS[0])


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


@pytest.fixture
def trees(spark, tmp_path):
    def write_trees(**replicas: list[tuple]) -> dict[str, str]:
        for name, files in replicas.items():
            archives = with_conflicting_columns(
                create_local_frame(spark, files, "archive string, content binary")
            )
            write_merkle_trees(archives, str(tmp_path / name))
        return {name: str(tmp_path / name) for name in replicas}

    return write_trees


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        make_record(1, b"inner").decode(),
        random_text(random.Random(17), 200_000),
    ] * 2
    rows = [
        (None, url, body)
        for url, body in zip([None, "a\r\n\r\nb"] * len(bodies), bodies)
    ]
    pages = with_conflicting_columns(
        create_local_frame(spark, rows, "page_id long, url string, html string")
    )
    write_archives(
        pages, str(tmp_path / "warc"), "2024-01-01T00:00:00Z", records_per_file=2
    )
    actual_bodies = [
        content[offset : offset + length - 4].partition(b"\r\n\r\n")[2].decode()
        for _, content in read_archives(spark, str(tmp_path / "warc")).collect()
        for offset, length, record_id in iter_record_spans(content)
        if record_id.startswith("<urn:uuid:")
    ]
    assert sorted(actual_bodies) == sorted(body or "" for body in bodies)


@given(
    st.lists(
        st.binary()
        | st.sampled_from([make_record(1, b"a"), b"WARC/1.", b"\x1f\x8b\x08"])
    )
)
def test_spans_cover_every_byte_once(parts):
    content = b"".join(parts)
    assert (
        b"".join(
            content[offset : offset + length]
            for offset, length, _ in iter_record_spans(content)
        )
        == content
    )


def test_parsing_resumes_after_corrupt_gzip_member():
    members = [gzip.compress(record, mtime=0) for record in RECORDS[:3]]
    spans = list(iter_record_spans(flip_bit(b"".join(members), len(members[0]) + 30)))
    assert [span.record_id for span in spans] == ["<100>", None, "<102>"]
    assert [span.length for span in spans] == list(map(len, members))


def test_audit_identifies_corrupt_record_and_replica(spark, trees):
    def make_files(**overrides: bytes) -> list[tuple]:
        intact_files = dict.fromkeys(("sound", "body", "header", "short", "long"), FILE)
        return [*(intact_files | overrides).items(), (None, None)]

    paths = trees(
        a=make_files(body=flip_bit(FILE, 250 * SIZE + 500))
        + [("lost", RECORDS[0])] * 2,
        b=make_files(header=flip_bit(FILE, 7 * SIZE), long=FILE + b"tail")
        + [("lost", RECORDS[0])],
        c=make_files(short=FILE[: 298 * SIZE + 10]),
    )
    expected = [
        ("sound", None, 0, len(FILE), None, "intact"),
        ("", None, 0, 0, None, "intact"),
        ("body", "a", 250 * SIZE, SIZE, "<350>", "altered"),
        ("header", "b", 7 * SIZE, SIZE, "<107>", "altered"),
        ("long", "b", len(FILE), 4, None, "unexpected"),
        ("short", "c", 298 * SIZE, SIZE, "<398>", "altered"),
        ("short", "c", 299 * SIZE, SIZE, "<399>", "missing"),
        ("lost", "c", 0, SIZE, "<100>", "missing"),
    ]
    assert_rows(audit_replicas(spark, paths), expected)


def test_two_replica_mismatch_is_disputed_and_matching_subtrees_are_skipped(
    spark, trees, tmp_path
):
    paths = trees(a=[("f", FILE)], b=[("f", flip_bit(FILE, 500))])
    # Corrupt the leaf digests in the matching subtrees, so the audit reports them if it reads them.
    corrupted_digest = expr("if(level = 0 AND parent > 0, X'00', digest)")
    spark.read.parquet(paths["b"]).withColumn("digest", corrupted_digest).write.parquet(
        str(tmp_path / "x")
    )
    report = audit_replicas(spark, paths | {"b": str(tmp_path / "x")})
    assert_rows(report, [("f", name, 0, SIZE, "<100>", "disputed") for name in "ab"])


def test_empty_replicas_produce_empty_report(spark, trees):
    assert audit_replicas(spark, trees(a=[], b=[])).collect() == []


def test_cli_audits_replica_folders(spark, tmp_path, output):
    folders = [tmp_path / name for name in "abc"]
    for folder, content in zip(folders, [FILE, FILE, flip_bit(FILE, 500)]):
        folder.mkdir()
        (folder / "crawl.warc").write_bytes(content)
    arguments = [
        "fixity_report",
        "--save",
        output["report"].path,
        "--replicas",
        *map(str, folders),
    ]
    cli.main(arguments, [queries])
    expected = ("crawl.warc", str(folders[2]), 0, SIZE, "<100>", "altered")
    assert_rows(output["report"].read(), [expected])
