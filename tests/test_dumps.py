"""Test ingestion of raw lines and archives. Malformed lines and corrupt files are synthetic."""

import gzip
import hashlib
import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from coaudience import cli, community_overlap
from coaudience.plans import auditing, dumps, overlap
from coaudience.sources import archive_io, json_lines
from coaudience.sources.archives import (
    Archives,
    _read_files,
    repartition_by_size,
    save_payloads,
)
from coaudience.sources.comment_table import CommentTable
from coaudience.sources.listing import list_dumps
from tests.helpers import assert_same_rows, get_physical_plan, rows, query_rows, table
from tests.made_up import EDGE_CASE_LINES, zstd

CONTENT = "".join(
    json.dumps({"author": f"å{n % 7}", "subreddit": f"s{n % 5}", "id": str(n)}) + "\n"
    for n in range(3000)
).encode()

# File name -> (payload, expected decompressed content or rejection reason).
FILES = {
    "plain.json": (CONTENT, CONTENT),
    "open end.json": (b"a\r\n\n\xffb", b"a\r\n\n\xffb"),
    "_nothing.json": (b"", b""),
    "only_line_feed.json": (b"\n", b"\n"),
    "two_members.json.gz": (
        gzip.compress(CONTENT[:99]) + gzip.compress(CONTENT[99:]),
        CONTENT,
    ),
    "long_window.json.zst": (zstd(CONTENT, window_log=31), CONTENT),
    "two_frames.json.zst": (zstd(CONTENT[:99]) + zstd(CONTENT[99:]), CONTENT),
    "nothing.json.zst": (zstd(b""), b""),
    "empty.json.zst": (b"", "undecodable"),
    "empty.json.gz": (b"", "undecodable"),
    "cut.json.zst": (zstd(CONTENT)[:-3], "undecodable"),
    "cut_second_frame.json.zst": (zstd(CONTENT) + zstd(CONTENT)[:2], "undecodable"),
    "trailing_junk.json.zst": (zstd(CONTENT) + b"not a frame", "undecodable"),
    "cut.json.gz": (gzip.compress(CONTENT)[:-3], "undecodable"),
    "wrong_crc.json.gz": (gzip.compress(CONTENT)[:-8] + b"12345678", "undecodable"),
    "not_packed.json.gz": (CONTENT, "undecodable"),
    "stale.json.zst": (zstd(CONTENT), "bad_checksum"),
}


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def split_lines(content):
    return content.removesuffix(b"\n").split(b"\n") if content else []


def expected_report_row(name, outcome):
    if isinstance(outcome, str):
        return name, outcome, None, None, None
    return name, "ok", len(outcome), len(split_lines(outcome)), sha256(outcome)


def count_valid_lines(outcomes):
    return Counter(
        line
        for outcome in outcomes
        if isinstance(outcome, bytes)
        for line in split_lines(outcome)
    )


def count_written_lines(output_dir):
    return count_valid_lines(file.read_bytes() for file in output_dir.glob("part-*"))


@pytest.fixture
def downloads(tmp_path):
    download_dir = tmp_path / "down loads"
    download_dir.mkdir()
    for name, (payload, _) in FILES.items():
        (download_dir / name).write_bytes(payload)
    checksums = {
        "plain.json": sha256(CONTENT),
        "stale.json.zst": sha256(b"an older file"),
    }
    manifest = "".join(f"{digest}  {name}\n" for name, digest in checksums.items())
    (download_dir / "sums.txt").write_text(manifest)
    return download_dir


def test_archives_are_validated_per_file_and_decompressed_losslessly(
    spark, downloads, tmp_path
):
    listing = list_dumps(spark, str(downloads), str(downloads / "sums.txt"))
    archives = Archives(listing)
    assert_same_rows(
        rows(archives.report()),
        [expected_report_row(n, o) for n, (_, o) in FILES.items()],
    )
    expected = count_valid_lines(outcome for _, outcome in FILES.values())
    archives.unpack(str(tmp_path / "lines"))
    assert count_written_lines(tmp_path / "lines") == expected
    assert archives.lines().count() == expected.total()


def test_archive_folder_overlap_reports_rejected_files(spark, downloads, tmp_path):
    pairs = dumps.archive_folder_to_overlap(
        spark, str(downloads), str(tmp_path / "out"), str(downloads / "sums.txt")
    )
    assert Counter(row[2:] for row in rows(pairs)) == {(7, 4 * 600, 4 * 600): 10}
    rejected = dict(rows(spark.read.parquet(str(tmp_path / "out" / "rejected"))))
    assert rejected == {
        name: reason for name, (_, reason) in FILES.items() if isinstance(reason, str)
    }


def test_each_file_is_opened_and_read_once(spark, downloads, monkeypatch):
    listing = list_dumps(spark, str(downloads), str(downloads / "sums.txt")).toArrow()
    open_counts, bytes_read = Counter(), []
    locate = archive_io.locate
    read = archive_io._ChecksumStream.read

    def read_and_count_bytes(stream, size):
        bytes_read.append(len(chunk := read(stream, size)))
        return chunk

    monkeypatch.setattr(
        archive_io, "locate", lambda uri: open_counts.update([uri]) or locate(uri)
    )
    monkeypatch.setattr(archive_io._ChecksumStream, "read", read_and_count_bytes)
    list(_read_files(listing.to_batches()))
    assert open_counts == Counter(listing["uri"].to_pylist()) and len(
        open_counts
    ) == len(FILES)
    assert sum(bytes_read) <= sum(listing["size"].to_pylist())


def test_lines_are_read_from_staged_copy(spark, downloads):
    archives = Archives(list_dumps(spark, f"{downloads}/two_*"))
    for name in FILES:
        (downloads / name).write_bytes(b"")
    assert archives.lines().count() == 2 * len(split_lines(CONTENT))


def test_partitions_are_balanced_by_bytes(spark):
    sizes = [10**9] * 4 + [10**8] * 20 + [10**6] * 2000
    files = table(spark, enumerate(sizes), "uri int, size bigint")
    partition_sizes = rows(
        repartition_by_size(files, 8).groupBy(spark_partition_id()).sum("size")
    )
    assert sum(size for _, size in partition_sizes) == sum(sizes)
    assert max(size for _, size in partition_sizes) <= 1.1 * sum(sizes) / 8


def test_dumps_are_imported_once_by_file_glob_or_directory(spark, tmp_path):
    payloads = {"2022-01/a.json.zst": zstd(CONTENT), "deep/er/RC_2022-02.json": CONTENT}
    payloads |= {"2022-03/a.json.zst": zstd(CONTENT)[:-3], "2022-03/notes.txt": b"{}"}
    for name, payload in payloads.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(payload)
    path = f"{tmp_path}/data/forum_comments.parquet"
    comment_table = CommentTable(spark, path)

    def import_and_count_by_month(source):
        cli.main(["import_dumps", f"{tmp_path}/in/{source}", path])
        return dict(rows(comment_table.read().groupBy("archive_month").count()))

    assert import_and_count_by_month("2022-01/a.json.zst") == {"2022-01": 3000}
    assert import_and_count_by_month("2022-0[13]/*") == {"2022-01": 3000}
    assert sorted(rows(comment_table.files()["archive_month", "status"])) == [
        ("2022-01", "ok"),
        ("2022-03", "undecodable"),
    ]
    (tmp_path / "in" / "2022-03" / "a.json.zst").write_bytes(zstd(CONTENT))
    assert import_and_count_by_month("") == {
        "2022-01": 3000,
        "2022-02": 3000,
        "2022-03": 3000,
    }
    assert overlap.top_community_overlap(spark, f"{tmp_path}/data").count() == 10
    assert auditing.comment_field_profile(spark, f"{tmp_path}/data").count() == 20


def test_reads_line_longer_than_read_buffer(tmp_path):
    lines = [b"short", b"x" * (3 * archive_io.READ_BYTES), b"", b"last"]
    (tmp_path / "long.json").write_bytes(b"\n".join(lines))
    chunks = archive_io.ArchiveReader(f"file:{tmp_path}/long.json").line_runs()
    assert [line for chunk in chunks for line in chunk.split(b"\n")] == lines


def test_save_payloads_prevents_path_traversal(spark):
    names = [
        "../outside.json",
        "/absolute.json",
        "..",
        "",
        "a b%20.json",
        "a+b%20.json",
    ]
    files = [(name, "..", None, name.encode()) for name in names]
    schema = (
        "file_name string, archive_month string, listed_sha256 string, payload binary"
    )
    listing = save_payloads(table(spark, files, schema))
    assert {uri.split("/")[-2] for _, uri, *_ in rows(listing)} == {"month-.."}
    expected = [expected_report_row(name, name.encode()) for name in names]
    assert_same_rows(rows(Archives(listing).report()), expected)


def test_list_dumps_raises_when_no_dumps_are_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_dumps(spark, str(tmp_path / "misspelt"))


def decompress_with_arrow(name, listed_sha256, payload):
    if listed_sha256 not in (None, sha256(payload)):
        return "bad_checksum"
    codec = {"zst": "zstd", "gz": "gzip"}.get(name.rpartition(".")[2])
    if codec == "zstd":
        # Arrow rejects large zstd windows. The files are small, so it is safe to patch each
        # frame header to declare a smaller window.
        for descriptor in (b"\x00", b"\x04"):
            frame_start = b"\x28\xb5\x2f\xfd" + descriptor
            payload = payload.replace(frame_start + b"\xa8", frame_start + b"\x80")
    try:
        return pa.input_stream(pa.py_buffer(payload), compression=codec).read()
    except OSError:
        return "undecodable"


def parse_json_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_archive_jobs_match_reference_decoder(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    files = query_rows(
        data_dir, "SELECT file_name, listed_sha256, payload FROM archive_files"
    )
    outcomes = {file[0]: decompress_with_arrow(*file) for file in files}
    line_counts = count_valid_lines(outcomes.values())
    report = dumps.unpack_archives(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        rows(report), [expected_report_row(*item) for item in outcomes.items()]
    )
    assert count_written_lines(tmp_path / "out" / "lines") == line_counts

    records = (parse_json_object(line.decode()) for line in line_counts.elements())
    comments = [
        (as_text(record.get("author")), as_text(record.get("subreddit")))
        for record in records
        if record is not None
    ]
    actual = dumps.read_archive_comments(spark, data_dir).select("author", "subreddit")
    assert_same_rows(rows(actual), comments)
    for _ in range(2):
        imported = dumps.import_dumps_to_table(spark, data_dir, str(tmp_path / "table"))
        assert_same_rows(rows(imported["author", "subreddit"]), comments)
    assert {name for (name,) in rows(imported[["file_name"]])} <= outcomes.keys()
    expected = community_overlap(
        table(spark, comments, "author string, subreddit string")
    )
    assert_same_rows(rows(dumps.overlap_from_archives(spark, data_dir)), rows(expected))


def test_schema_inference_preserves_all_keys_and_records(spark, awkward_dir):
    lines = query_rows(awkward_dir, "SELECT line FROM archive_lines")
    records = [
        record for (line,) in lines if (record := parse_json_object(line)) is not None
    ]
    inferred = dumps.infer_comment_json(spark, awkward_dir).toArrow()
    assert set(inferred.column_names) == {
        key for record in records for key in record
    } - {""}
    author_counts = Counter(as_text(record.get("author")) for record in records)
    assert Counter(inferred["author"].to_pylist()) == author_counts


def test_duplicate_json_key_counts_once_with_last_value(spark):
    line = '{"score":"x","author":"a","score":2,"author":null,"edited":{"k":1,"k":2}}'
    lines = table(
        spark, [("m", line), ("m", "{}")], "archive_month string, line string"
    )
    assert rows(json_lines.parse_comments(lines.limit(1), ["score", "author"])) == [
        (2, None)
    ]
    assert sorted(rows(json_lines.compute_schema_drift(lines))) == [
        ("m", "author", "null", 1, 2),
        ("m", "edited", "object", 1, 2),
        ("m", "score", "number", 1, 2),
    ]


def test_preserves_numeric_literals_without_dropping_valid_lines(spark):
    decimal = "12345678901234567890.123456789"
    huge_int = "9" * 1200
    expected = {
        '{"author":1.50,"score":1.50,"edited":1.50}': ("1.50", None, True),
        '{"author": 1.5 ,"score":9223372036854775807}': ("1.5", 2**63 - 1, None),
        '{"author":1e400,"score":-0,"edited":-1E-400}': ("1e400", 0, True),
        f'{{"author":{decimal},"edited":"1.50"}}': (decimal, None, None),
        f'{{"unused":{huge_int},"author":"a","score":3}}': ("a", 3, None),
        f'{{"author":{huge_int},"score":{huge_int},"edited":{huge_int}}}': (
            huge_int,
            None,
            True,
        ),
        '{"author":[1.50,{"x":-0.0},7],"edited":[1.5]}': (
            '[1.50,{"x":-0.0},7]',
            None,
            None,
        ),
        r'{"author":"\":1.50,\\","\u0073core":2,"x":0.10}': ('":1.50,\\', 2, None),
    }
    malformed = [
        '{"author":1.}',
        '{"author":01.5}',
        "{1.5:1.5}",
        '{"x":1.5,2.5}',
        '{"x":1.5',
    ]
    values = [("m", line) for line in [*expected, *malformed]]
    lines = table(spark, values, "archive_month string, line string")
    actual = rows(json_lines.parse_comments(lines, ["author", "score", "edited"]))
    assert actual == list(expected.values())
    assert ("m", "unused", "number", 1, 8) in rows(
        json_lines.compute_schema_drift(lines)
    )


def test_rejects_nonstandard_json(spark):
    lines = [
        '{"score":NaN}',
        '{"score":01}',
        '{"score":1,}',
        "{score:1}",
        '{"id":"a\tb"}',
        "{}//",
    ]
    assert json_lines.parse_comments(table(spark, zip(lines), "line string")).isEmpty()


def test_each_line_is_read_and_parsed_once(spark, tmp_path):
    (tmp_path / "dump.json.gz").write_bytes(gzip.compress(CONTENT))
    comments = json_lines.read_comments(spark, str(tmp_path), ["author", "subreddit"])
    plan = get_physical_plan(community_overlap(comments))
    assert plan.count("from_json") == plan.count("FileScan") == 1


def test_json_files_to_overlap_samples_by_id(spark, tmp_path):
    (tmp_path / "dump.json").write_bytes(CONTENT + "\n".join(EDGE_CASE_LINES).encode())
    dump_path = str(tmp_path / "dump.json")
    output_path = str(tmp_path / "pairs")
    expected = community_overlap(json_lines.read_comments(spark, dump_path), 200, 0.5)
    actual = rows(dumps.json_files_to_overlap(spark, dump_path, output_path, 200, 0.5))
    assert actual and all(row[3] < 400 for row in actual)
    assert_same_rows(actual, rows(expected))


def test_every_line_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    rejected = dumps.quarantine_bad_lines(spark, awkward_dir, str(tmp_path / "out"))
    accepted, quarantined = (
        rows(
            spark.read.parquet(f"{tmp_path}/out/verdict={verdict}").select(
                "line_id", "line"
            )
        )
        for verdict in ("accepted", "quarantined")
    )
    input_lines = query_rows(awkward_dir, "SELECT line_id, line FROM archive_lines")
    assert_same_rows(accepted + quarantined, input_lines)
    assert len(quarantined) == rejected.count()
