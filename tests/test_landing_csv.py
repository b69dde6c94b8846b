"""Landing CSV parsing against Python's csv module, plus hand-made edge cases."""

import pytest

from tests.csv_bruteforce import expected_audit, expected_rows
from tests.oracle import assert_same
from trendlens.sources.landing_csv import csv_landing_file_audit, ingest_feed_csv, parse_landing_files
from trendlens.sources.snapshots import FEED_COLUMNS
from trendlens.sources.tables import read_feed_files


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_parse_matches_csv_module(spark, request, tables):
    files = read_feed_files(spark, request.getfixturevalue(tables))
    local = [(r.file_name, r.body) for r in files.select("file_name", "body").collect()]
    got = parse_landing_files(files).collect()
    assert_same(got, expected_rows(local), "parse")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_audit_matches_csv_module(spark, request, tables):
    files = read_feed_files(spark, request.getfixturevalue(tables))
    local = [(r.file_name, r.body) for r in files.select("file_name", "body").collect()]
    got = csv_landing_file_audit(files).collect()
    assert_same(got, expected_audit(local), "audit")


def _files(spark, bodies):
    return spark.createDataFrame(
        [(f"f{i}.csv", None, b) for i, b in enumerate(bodies)], "file_name string, landed_at timestamp, body string"
    )


def test_edge_cases(spark):
    header = ",".join(FEED_COLUMNS)
    # Landing file bodies made up for this test.
    bodies = [
        header + "\r\n",  # header only, CRLF
        header,  # header only, no line break
        "",  # empty file
        # quoted newline, doubled quotes next to a comma, empty last field, extra column
        header + ",extra\n" + 'a,25.14.11,"t ""x"", y",ch,24,,"p|""q""",1, 2 ,n/a,,,False,True,,"line1\r\nline2",z\n',
        # reordered, missing columns, quoted-everything file with an empty quoted text
        '"views","video_id","title"\n"10","b",""\n',
    ]
    rows = {r.file_name: r for r in ingest_feed_csv(_files(spark, bodies)).collect()}
    assert set(rows) == {"f3.csv", "f4.csv"}
    a = rows["f3.csv"]
    assert a.title == 't "x", y' and a.tags == 'p|"q"' and a.views == 1 and a.likes == 2
    assert a.dislikes is None and a.description == "line1\r\nline2" and a.category_id == "24"
    assert str(a.trending_date) == "2025-11-14" and a.publish_time is None
    b = rows["f4.csv"]
    assert b.video_id == "b" and b.views == 10 and b.title is None and b.channel_title is None
    audit = {r.file_name: r for r in csv_landing_file_audit(_files(spark, bodies)).collect()}
    assert audit["f0.csv"].crlf and audit["f0.csv"].data_records == 0 and audit["f0.csv"].header_columns == 16
    assert not audit["f1.csv"].crlf and audit["f1.csv"].data_records == 0
    assert audit["f2.csv"].data_records == 0 and audit["f2.csv"].header_columns == 0
    assert audit["f3.csv"].extra_columns == ["extra"] and audit["f3.csv"].ragged_records == 0
    assert len(audit["f4.csv"].missing_columns) == 13


def test_csv_files_on_storage_batch_and_stream(spark, odd, scratch):
    """Landing bodies written as real files parse the same as from the landing-file table."""
    import os

    from trendlens.sources.landing_csv import read_landing_csv_files
    from trendlens.streaming.sources import landing_csv_stream
    from trendlens.streaming.tables import run_until_caught_up

    files = read_feed_files(spark, odd).orderBy("file_name").limit(12).collect()
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for i, f in enumerate(files):
        with open(os.path.join(folder, f"file{i:02d}.csv"), "w", newline="") as out:
            out.write(f.body)
    want = sorted(
        tuple(r)[1:] for r in parse_landing_files(
            spark.createDataFrame([(f.file_name, f.landed_at, f.body) for f in files],
                                  "file_name string, landed_at timestamp, body string")).collect())
    got = sorted(tuple(r)[1:] for r in parse_landing_files(read_landing_csv_files(spark, folder)).collect())
    assert got == want
    out_dir = os.path.join(scratch, "stream_out")
    run_until_caught_up(
        parse_landing_files(landing_csv_stream(spark, folder, max_files_per_trigger=5))
        .writeStream.format("parquet").option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    streamed = sorted(tuple(r)[1:] for r in spark.read.parquet(f"{out_dir}/rows").collect())
    assert streamed == want


def test_files_missing_columns_are_held_back(spark):
    from trendlens.sources.landing_csv import files_ready_for_ingest, held_back_files

    header = ",".join(FEED_COLUMNS)
    # Landing file bodies made up for this test: one complete, one without its counters.
    files = _files(spark, [header + "\na,25.14.11\n", "video_id,trending_date\nb,25.15.11\n"])
    assert [r.file_name for r in files_ready_for_ingest(files).collect()] == ["f0.csv"]
    held = held_back_files(files).collect()
    assert [r.file_name for r in held] == ["f1.csv"] and "views" in held[0].missing_columns


def test_lone_carriage_returns_and_inner_quotes_stay_in_their_field(spark):
    body = 'video_id,title,tags\r\na,one\rline,5" pipe\r\nb,"x\ry, ""z""",t"a"g\r\n'
    got = parse_landing_files(_files(spark, [body])).select("video_id", "title", "tags").collect()
    assert sorted(map(tuple, got)) == [("a", "one\rline", '5" pipe'), ("b", 'x\ry, "z"', 't"a"g')]
