"""Streaming jobs: restarts lose and repeat nothing, and the end state equals
the batch jobs."""

import glob
import os
import shutil

import pytest
from compare import duckdb_rows, normalise
from fixtures import log_text
from pyspark.sql import functions as F

from connlens.plans import reference_sql
from connlens.sources.tables import read_table
from connlens.sources.zeek import parse_log_lines
from connlens.streaming import jobs
from connlens.streaming.common import read_log_file_stream, read_stream, run_to_end


def _split(df, folder, parts):
    """Write a table as several files, one per arrival."""
    df = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival={p:03d}")


def _move_in(spark, src, dst, parts):
    """Copy staged files into the watched folder, as if they had just arrived."""
    os.makedirs(dst, exist_ok=True)
    for p in parts:
        (part,) = glob.glob(f"{src}/arrival={p:03d}/part-*.parquet")
        shutil.copy(part, f"{dst}/conn-{p:03d}.parquet")


@pytest.fixture(scope="module")
def arrivals(spark, sf0001, tmp_path_factory):
    staged = str(tmp_path_factory.mktemp("staged"))
    _split(read_table(spark, sf0001, "conn_log"), staged, 4)
    return staged


def _stream(spark, folder, schema):
    return read_stream(spark, folder, schema, max_files_per_trigger=1).where(F.lit(True))


def _same(df, data_dir, name):
    _, d_rows = duckdb_rows(data_dir, reference_sql(name))
    assert normalise([tuple(r) for r in df.collect()]) == normalise(d_rows)


def test_timeline_and_scan_survive_restart(spark, sf0001, arrivals, tmp_path):
    schema = read_table(spark, sf0001, "conn_log").schema
    src = str(tmp_path / "incoming")
    timeline = jobs.StreamPaths(str(tmp_path / "ck1"), str(tmp_path / "out1"))
    scan = jobs.StreamPaths(str(tmp_path / "ck2"), str(tmp_path / "out2"))
    totals = jobs.StreamPaths(str(tmp_path / "ck3"), str(tmp_path / "out3"))
    for batch in ([0, 1], [2, 3]):
        _move_in(spark, arrivals, src, batch)
        # Each round is a fresh start of the queries from their checkpoints.
        run_to_end(jobs.stream_handshake_timeline(_stream(spark, src, schema), timeline))
        run_to_end(jobs.stream_syn_flood_scan(_stream(spark, src, schema), scan))
        run_to_end(jobs.stream_traffic_totals(_stream(spark, src, schema), totals))
    _same(jobs.read_handshake_timeline(spark, timeline.output), sf0001, "handshake_timeline_all")
    _same(jobs.read_syn_flood_scan(spark, scan.output), sf0001, "syn_flood_scan")
    total = jobs.read_traffic_totals(spark, totals.output).first()
    assert total.connections == read_table(spark, sf0001, "conn_log").count()


def test_replayed_batch_does_not_double_count(spark, sf0001, arrivals, tmp_path):
    schema = read_table(spark, sf0001, "conn_log").schema
    src = str(tmp_path / "incoming")
    paths = jobs.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "out"))
    _move_in(spark, arrivals, src, [0, 1, 2, 3])
    run_to_end(jobs.stream_traffic_totals(_stream(spark, src, schema), paths))
    # Drop the record of the last committed batch, as if the run had stopped
    # after writing its output but before committing: the batch is replayed.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_to_end(jobs.stream_traffic_totals(_stream(spark, src, schema), paths))
    assert jobs.read_traffic_totals(spark, paths.output).first().connections == read_table(
        spark, sf0001, "conn_log"
    ).count()


def test_log_lines_across_batches_use_their_header(spark, tmp_path):
    lines = [(f"s/{name}", i + 1, line) for name in ("a.log", "b.txt") for i, line in enumerate(log_text())]
    header_last = [r for r in lines if not r[2].startswith("#fields")] + [r for r in lines if r[2].startswith("#fields")]
    src = str(tmp_path / "incoming")
    paths = jobs.IngestStreamPaths(*(str(tmp_path / n) for n in ("ck", "out", "rej", "hdr", "wait")))
    rep = spark.createDataFrame([], "ip string, country string, rating string")
    schema = "file string, line_no bigint, line string"
    chunks = [header_last[:10], header_last[10:25], header_last[25:]]
    os.makedirs(src)
    for i, chunk in enumerate(chunks):
        staged = str(tmp_path / f"staged-{i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(staged)
        (part,) = glob.glob(f"{staged}/part-*.parquet")
        shutil.copy(part, f"{src}/lines-{i}.parquet")
        stream = read_stream(spark, src, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        run_to_end(jobs.stream_ingest_logs(stream, rep, paths))
    got = jobs.read_ingested(spark, paths.output)
    assert got.count() == 14
    assert got.select("uid").distinct().count() == 14
    rejects = {tuple(r) for r in jobs.read_ingest_rejects(spark, paths, 2).collect()}
    assert rejects == {("s/b.txt", None, "extension")}


def test_second_header_may_arrive_first(spark, tmp_path):
    # Made-up files: one changes its layout half way, one has comments only, one lacks fields.
    text = log_text()
    swapped = text[5].replace("id.orig_h", "x").replace("id.resp_h", "id.orig_h").replace("\tx\t", "\tid.resp_h\t")
    two = [*text[:-1], swapped, text[-1]]
    rows = [("a.log", i, line) for i, line in enumerate(two, 1)] + [("b.log", 1, "#separator"), ("b.log", 2, "#path\tconn")]
    rows += [("c.log", 1, "#path"), ("c.log", 2, "#fields\tts\tuid"), ("c.log", 3, "#close")]
    schema = "file string, line_no bigint, line string"
    expected = parse_log_lines(spark.createDataFrame(rows, schema))
    paths = jobs.IngestStreamPaths(*(str(tmp_path / n) for n in ("ck", "out", "rej", "hdr", "wait")))
    rep = spark.createDataFrame([], "ip string, country string, rating string")
    src = str(tmp_path / "incoming")
    for i, chunk in enumerate([rows[12:], rows[3:12], rows[:3]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(src)
        run_to_end(jobs.stream_ingest_logs(read_stream(spark, src, spark.createDataFrame([], schema).schema), rep, paths))
    got = {(r.uid, r.src, r.dst) for r in jobs.read_ingested(spark, paths.output).collect()}
    assert got == {(r.uid, r.id_orig_h, r.id_resp_h) for r in expected.records.collect()} and len(got) == 14
    rejects = {tuple(r) for r in jobs.read_ingest_rejects(spark, paths, 2).collect()}
    assert rejects == {tuple(r) for r in expected.rejects.collect()} == {("b.log", None, "missing_field"), ("c.log", None, "missing_field")}


def test_raw_log_files_stream_into_the_table(spark, tmp_path):
    src = tmp_path / "arriving"
    src.mkdir()
    paths = jobs.IngestStreamPaths(*(str(tmp_path / n) for n in ("ck", "out", "rej", "hdr", "wait")))
    rep = spark.createDataFrame([], "ip string, country string, rating string")
    # Made-up logs; the second is read in several splits, and its name looks like a pattern.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    # Loading a file's content as one value would fail above this length.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    try:
        for name in ("a.log", "b [1].log", "c.txt"):
            (src / name).write_text("\n".join(log_text()) + "\n")
            run_to_end(jobs.stream_ingest_log_files(read_log_file_stream(spark, str(src)), rep, paths))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert jobs.read_ingested(spark, paths.output).count() == 28
    rejects = {(r.file.rsplit("/", 1)[-1], r.reason) for r in jobs.read_ingest_rejects(spark, paths, 2).collect()}
    assert rejects == {("c.txt", "extension")}


def test_compaction_keeps_the_sums(spark, sf0001, arrivals, tmp_path):
    schema = read_table(spark, sf0001, "conn_log").schema
    src = str(tmp_path / "incoming")
    paths = jobs.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "out"))
    _move_in(spark, arrivals, src, [0, 1])
    run_to_end(jobs.stream_handshake_timeline(_stream(spark, src, schema), paths))
    jobs.compact_handshake_timeline(spark, paths.output, 1)
    _move_in(spark, arrivals, src, [2, 3])
    run_to_end(jobs.stream_handshake_timeline(_stream(spark, src, schema), paths))
    _same(jobs.read_handshake_timeline(spark, paths.output), sf0001, "handshake_timeline_all")
    jobs.compact_handshake_timeline(spark, paths.output, 3)
    _same(jobs.read_handshake_timeline(spark, paths.output), sf0001, "handshake_timeline_all")


def test_tables_stored_as_folders(spark, sf0001, tmp_path):
    from connlens.streaming.plans import stream_handshake_timeline, stream_traffic_totals

    spark.read.parquet(f"{sf0001}/conn_log.parquet").repartition(3).write.parquet(str(tmp_path / "conn_log.parquet"))
    for job in (stream_traffic_totals, stream_handshake_timeline):
        whole, parts = (sorted(map(tuple, job(spark, folder).collect())) for folder in (sf0001, str(tmp_path)))
        assert whole and whole == parts


def test_half_open_copies_in_later_batches_count_once(spark, sf0001, arrivals, tmp_path):
    schema = read_table(spark, sf0001, "conn_log").schema
    src = str(tmp_path / "incoming")
    paths = jobs.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "out"))
    for batch in ([2, 3], [0, 1]):
        _move_in(spark, arrivals, src, batch)
        run_to_end(jobs.stream_half_open(_stream(spark, src, schema), paths))
    shutil.copy(f"{src}/conn-000.parquet", f"{src}/copy-000.parquet")
    run_to_end(jobs.stream_half_open(_stream(spark, src, schema), paths))
    _same(jobs.read_half_open_peaks(spark, paths.output), sf0001, "stream_half_open_peaks")
    jobs.compact_half_open(spark, paths.output, 2)
    _same(jobs.read_half_open_peaks(spark, paths.output), sf0001, "stream_half_open_peaks")
