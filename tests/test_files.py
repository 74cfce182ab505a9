"""Round trips of the file sources and sinks, and idempotent loads."""

import datetime as dt

from fixtures import log_lines_df, log_text, reputation_df
from pyspark.sql import functions as F

from connlens.operators.connections import normalize_connections
from connlens.operators.reputation import enrich_connections
from connlens.plans.ingest import load_logs
from connlens.schemas import CONNECTION_COLUMNS
from connlens.sources import connections_store as store
from connlens.sources.exports import _whole_number, parse_exports
from connlens.sources.reputation_store import read_reputation, refresh_reputation
from connlens.sources.zeek import parse_log_lines, read_log_files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_export_keeps_null_empty_and_na(spark, tmp_path):
    parsed = parse_log_lines(log_lines_df(spark))
    conn = enrich_connections(normalize_connections(parsed.records), reputation_df(spark))
    odd = conn.limit(3).withColumn("country_src", F.lit("NA")).withColumn("history", F.lit(""))
    odd = odd.withColumn("rating_dst", F.lit(None).cast("string")).withColumn("uid", F.concat(F.col("uid"), F.lit(",\"x")))
    texts = [" x", "x ", "two\nlines", "a\r\nb", "back\\nslash", "\\", "\\\\\n"]
    breaks = conn.limit(1).withColumn("history", F.explode(F.array(*[F.lit(t) for t in texts])))
    data = conn.unionByName(odd).unionByName(breaks)
    path = store.write_connections(data, str(tmp_path), dt.datetime(2024, 3, 15, 1, 2, 3))
    assert path.endswith("2024-03-15_01-02-03_processed_data")
    back = store.read_connections_csv(spark, path)
    assert back.columns == CONNECTION_COLUMNS
    assert _rows(back) == _rows(data.select(*CONNECTION_COLUMNS))


def test_whole_numbers_in_exports(spark):
    expected = {"7": 7, "1e+05": 100000, "1.50e1": 15, "100e-2": 1, "2.0": 2, "0.0": 0, "-3e2": -300, "1e-12": None, "1.00000000001": None,
                "1.5": None, "15e-1": None, "1e-99999999999": None, "x": None, "": None}
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: r.n for r in df.select("t", _whole_number(F.col("t"), "bigint").alias("n")).collect()} == expected


def test_raw_log_files_read_like_lines(spark, tmp_path):
    text = "\n".join(log_text()) + "\n"
    (tmp_path / "a.log").write_text(text)
    lines = read_log_files(spark, str(tmp_path / "a.log"))
    assert lines.count() == len(log_text())
    assert lines.where("line_no = 6").first().line.startswith("#fields")
    assert parse_log_lines(lines).records.count() == 14


def test_large_files_are_read_in_splits(spark, tmp_path):
    files = {name: [*log_text(), "", *(f"# note {i} é" for i in range(n))] for name, n in (("a.log", 3000), ("b.log", 10), ("c.log", 700))}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode() + b"\n" * (name != "b.log"))
    (tmp_path / "empty.log").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_log_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 8
        found = sorted((r.file.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [(name, i, line) for name in sorted(files) for i, line in enumerate(files[name], 1)]


def test_answers_must_be_valid_json(spark):
    from connlens.operators.reputation import parse_reputation

    # Made-up answers: NaN is no JSON value.
    body = '{"data":{"attributes":{"country":"DE","last_analysis_stats":{"harmless":3}%s}}}'
    rows = [("192.0.2.1", 200, body % "", None), ("192.0.2.2", 200, body % ',"score":NaN', None), ("192.0.2.3", 200, body % ',"score":-Infinity', None)]
    found = parse_reputation(spark.createDataFrame(rows, "ip string, status int, body string, fetched_at timestamp"))
    assert [r.ip for r in found.collect()] == ["192.0.2.1"]


def test_rejections(spark):
    # Made-up broken files for the test.
    text = log_text()
    cut = text[:8] + [text[8][:20]] + ["", "1.5\tX\t-\t1\t-\t2\ttcp\tS0\tmaybe\tT\tS\t1\t2"]
    reordered_fields = ["uid", "ts"] + [f for f in log_text()[5].split("\t")[1:] if f not in ("uid", "ts")]
    lines = (
        log_lines_df(spark, "x/a.log", cut)
        .unionByName(log_lines_df(spark, "x/b.LOG"))
        .unionByName(log_lines_df(spark, "x/c.log", [l for l in text if not l.startswith("#fields")]))
        .unionByName(log_lines_df(spark, "x/d.log", ["#fields\t" + "\t".join(reordered_fields)]))
    )
    parsed = parse_log_lines(lines)
    got = {(r.file, r.line_no, r.reason) for r in parsed.rejects.collect()}
    assert got == {("x/a.log", 9, "field_count"), ("x/a.log", 11, "bad_value"), ("x/b.LOG", None, "extension"),
                   ("x/c.log", None, "missing_field")}
    assert parsed.records.where("file = 'x/a.log'").count() == 2


def test_reordered_fields_are_read_by_name(spark):
    fields = log_text()[5].split("\t")[1:]
    order = list(reversed(range(len(fields))))
    rows = [",".join(r.split(",")[i] for i in order) for r in __import__("fixtures").ROWS]
    lines = log_lines_df(spark, "r.log", log_text(rows, [fields[i] for i in order]))
    plain = parse_log_lines(log_lines_df(spark, "r.log")).records
    assert _rows(parse_log_lines(lines).records.drop("line_no")) == _rows(plain.drop("line_no"))


def test_export_rows_typed(spark):
    cols = ["file"] + CONNECTION_COLUMNS
    row = ["f.csv", "C1", "01.03.24", "00:00:01", "1.2.3.4", "80", "1e+05", "TRUE", "harmless", "NA",
           "10.0.0.1", "443", "NA", "NA", "local", "local", "tcp", "SF", "NA"]
    bad = list(row)
    bad[5] = "eighty"
    parsed = parse_exports(spark.createDataFrame([row, bad], ", ".join(f"{c} string" for c in cols)))
    (good,) = parsed.rows.collect()
    assert good.orig_ip_bytes == 100000 and good.country_src == "NA" and good.resp_ip_bytes is None
    assert good.is_local_dst is None and good.history is None and good.src_port == 80
    assert [tuple(r) for r in parsed.rejects.collect()] == [("f.csv", "C1", "bad_value")]


def test_reputation_refresh_is_idempotent(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    assert read_reputation(spark, cache_path).count() == 0
    reputation_df(spark).write.parquet(cache_path)
    responses = spark.createDataFrame(
        [
            ("198.51.100.1", 200, '{"data":{"attributes":{"country":"XX","last_analysis_stats":{"harmless":1}}}}', dt.datetime(2024, 3, 15)),
            ("192.0.2.7", 429, "", dt.datetime(2024, 3, 15)),
            ("192.0.2.8", 200, '{"data":{"attributes":{"last_analysis_stats":{"harmless":1,"malicious":1}}}}', dt.datetime(2024, 3, 16)),
            ("192.0.2.8", 200, '{"data":{"attributes":{"country":"NA","last_analysis_stats":{"malicious":3}}}}', dt.datetime(2024, 3, 15)),
            ("192.0.2.9", 200, '{"data":{"attributes":{"country":"NA","last_analysis_stats":{"harm', dt.datetime(2024, 3, 15)),
        ],
        "ip string, status int, body string, fetched_at timestamp",
    )
    added = {tuple(r) for r in refresh_reputation(spark, cache_path, responses).collect()}
    assert added == {("192.0.2.8", "NA", "malicious")}
    assert refresh_reputation(spark, cache_path, responses).count() == 0
    assert read_reputation(spark, cache_path).count() == 7


def test_load_skips_committed_files(spark, tmp_path):
    table = str(tmp_path / "table")
    rep = reputation_df(spark)
    first = load_logs(log_lines_df(spark, "a.log"), rep, table)
    assert first.table.count() == 14
    both = log_lines_df(spark, "a.log").unionByName(log_lines_df(spark, "b.log"))
    second = load_logs(both, rep, table)
    assert second.table.count() == 28
    again = load_logs(both, rep, table)
    assert again.table.count() == 28
    assert again.rejects.count() == 0
    assert {r.source_file for r in again.table.select("source_file").distinct().collect()} == {"a.log", "b.log"}


def test_load_quarantines_rejections(spark, tmp_path):
    # Made-up broken file for the test: one cut line.
    text = log_text()
    lines = log_lines_df(spark, "c.log", text[:8] + [text[8][:15]] + text[9:]).unionByName(log_lines_df(spark, "d.txt"))
    result = load_logs(lines, reputation_df(spark), str(tmp_path / "t"))
    assert result.table.count() == 13
    assert {tuple(r) for r in result.rejects.collect()} == {("c.log", 9, "field_count"), ("d.txt", None, "extension")}


def test_header_only_log_gives_no_rows_and_no_rejects(spark):
    header_only = [l for l in log_text() if l.startswith("#")]
    parsed = parse_log_lines(log_lines_df(spark, "empty.log", header_only))
    assert parsed.records.count() == 0 and parsed.rejects.count() == 0
    conn = enrich_connections(normalize_connections(parsed.records), reputation_df(spark))
    assert conn.columns == CONNECTION_COLUMNS and conn.count() == 0


def test_unset_values_are_null(spark):
    rows = ["1705320000.5,C1,198.51.100.1,-,10.0.0.1,80,tcp,-,-,T,-,-,0"]
    parsed = parse_log_lines(log_lines_df(spark, "u.log", log_text(rows)))
    (r,) = parsed.records.collect()
    assert (r.id_orig_p, r.conn_state, r.local_orig, r.history, r.orig_ip_bytes) == (None, None, None, None, None)
    assert r.local_resp is True and r.resp_ip_bytes == 0


def test_uploaded_files_are_routed_by_extension(spark, tmp_path):
    from connlens.plans.ingest import ingest_files

    text = "\n".join(log_text()) + "\n"
    for name in ("a.log", "b.LOG"):
        (tmp_path / name).write_text(text)
    header = ",".join(CONNECTION_COLUMNS)
    row = "C9,15.01.24,12:00:00,198.51.100.9,1,1e+02,FALSE,harmless,NA,10.0.0.1,80,5,TRUE,local,local,tcp,SF,S"
    (tmp_path / "x.csv").write_text(header + "\n" + row + "\n")
    rows, rejects = ingest_files(
        spark, [str(tmp_path / "a.log"), str(tmp_path / "b.LOG")], [str(tmp_path / "x.csv")], reputation_df(spark)
    )
    got = {r.source_file.rsplit("/", 1)[-1] for r in rows.select("source_file").distinct().collect()}
    assert got == {"a.log", "x.csv"} and rows.count() == 15
    exported = rows.where("uid = 'C9'").first()
    assert exported.orig_ip_bytes == 100 and exported.country_src == "NA"
    assert {(r.file.rsplit("/", 1)[-1], r.reason) for r in rejects.collect()} == {("b.LOG", "extension")}


def test_search_ignores_case_and_empty_text_keeps_all(spark):
    from connlens.operators.report import search_connections

    conn = enrich_connections(normalize_connections(parse_log_lines(log_lines_df(spark)).records), reputation_df(spark))
    assert search_connections(conn, "").count() == 14
    hits = {r.uid for r in search_connections(conn, "REJ 198.51.100.1").collect()}
    assert hits == {"C03"}
    assert {r.uid for r in search_connections(conn, "MALICIOUS true").collect()} == {f"C0{i}" for i in range(1, 7)}


def test_reputation_drift_flags_contradicted_entries(spark):
    from connlens.operators.reputation import reputation_drift

    # Made-up cache rows and stored answers for the test.
    cache = spark.createDataFrame(
        [("192.0.2.1", None, "harmless"), ("192.0.2.2", "US", "harmless"), ("192.0.2.2", "US", "harmless")],
        "ip string, country string, rating string",
    )
    body = '{{"data":{{"attributes":{{"country":"{c}","last_analysis_stats":{{"{r}":5}}}}}}}}'
    responses = spark.createDataFrame(
        [
            ("192.0.2.1", 200, body.format(c="NA", r="harmless"), dt.datetime(2024, 3, 15)),
            ("192.0.2.2", 200, body.format(c="US", r="harmless"), dt.datetime(2024, 3, 15)),
            ("192.0.2.2", 200, body.format(c="US", r="malicious"), dt.datetime(2024, 3, 16)),
        ],
        "ip string, status int, body string, fetched_at timestamp",
    )
    got = {r.ip: (r.answers, r.disagreeing, r.latest_country, r.latest_rating) for r in reputation_drift(cache, responses).collect()}
    assert got == {"192.0.2.1": (1, 1, "NA", "harmless"), "192.0.2.2": (2, 1, "US", "malicious")}


def test_half_written_file_list_commits_nothing(spark, tmp_path):
    from connlens.schemas import CONNECTION_SCHEMA
    from connlens.sources.connections_store import append_loaded, loaded_files, read_loaded

    empty = [f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in CONNECTION_SCHEMA if f.name not in ("uid", "date")]
    conn = spark.range(6).selectExpr("concat('u', id) uid", "'01.03.24' date", *empty, "concat('f', id, '.log') source_file")
    files = conn.selectExpr("source_file file").repartition(3)
    load = append_loaded(conn, files, str(tmp_path))
    assert read_loaded(spark, str(tmp_path)).count() == 6 and loaded_files(spark, str(tmp_path)).count() == 6
    # A stop before the end of the write leaves no _SUCCESS file.
    (marker,) = tmp_path.glob(f"*/{load}/_SUCCESS")
    marker.unlink()
    assert read_loaded(spark, str(tmp_path)).count() == 0 and loaded_files(spark, str(tmp_path)).count() == 0
    append_loaded(conn, files, str(tmp_path))
    assert read_loaded(spark, str(tmp_path)).count() == 6
