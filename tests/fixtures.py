"""A 14-connection Zeek log and a six-row reputation cache, made up for the tests.

The addresses are documentation ranges; every value is invented.
"""

from __future__ import annotations

FIELDS = [
    "ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto", "conn_state",
    "local_orig", "local_resp", "history", "orig_ip_bytes", "resp_ip_bytes",
]

ROWS = [
    "1705320000.100000,C01,198.51.100.1,40001,10.0.0.1,80,tcp,S0,F,T,S,60,0",
    "1705320000.900000,C02,198.51.100.1,40002,10.0.0.1,80,tcp,S0,F,T,S,60,0",
    "1705320001.000000,C03,198.51.100.1,40003,10.0.0.1,80,tcp,REJ,F,T,Sr,60,40",
    "1705320059.999999,C04,198.51.100.1,40004,10.0.0.1,80,tcp,RSTOS0,F,T,SR,100,0",
    "1705320060.000000,C05,198.51.100.1,40005,10.0.0.2,22,tcp,S0,F,T,S,60,0",
    "1705320061.000000,C06,198.51.100.1,40006,10.0.0.2,22,tcp,S0,F,T,S,60,0",
    "1705320062.000000,C07,198.51.100.2,40001,10.0.0.1,80,tcp,SF,F,T,ShADadFf,500,1500",
    "1705320120.000000,C08,198.51.100.2,40007,10.0.0.1,443,tcp,SF,F,T,ShADadFf,700,2100",
    "1705320125.000000,C09,198.51.100.2,40008,10.0.0.1,53,udp,S0,F,T,D,70,0",
    "1705406400.000000,C10,198.51.100.2,40009,10.0.0.1,80,tcp,SF,F,T,ShADadFf,400,800",
    "1705323600.000000,C11,198.51.100.3,40010,10.0.0.1,443,tcp,RSTO,F,T,ShADR,300,200",
    "1705323601.000000,C12,198.51.100.4,40011,10.0.0.2,53,udp,SF,F,T,Dd,80,120",
    "1705323602.000000,C13,198.51.100.5,8,10.0.0.2,0,icmp,OTH,F,T,-,84,84",
    "1705323603.000000,C14,10.0.0.9,50000,203.0.113.1,443,tcp,SF,T,F,ShADadFf,900,5000",
]

REPUTATION = [
    ("198.51.100.1", "US", "malicious"),
    ("198.51.100.2", "DE", "harmless"),
    ("198.51.100.3", "FR", "undetected"),
    ("198.51.100.4", "unfound", "harmless"),
    ("198.51.100.5", "JP", "harmless"),
    ("203.0.113.1", "US", "harmless"),
]

COUNTRY_CODES = [
    ("United States", "US"),
    ("Germany", "DE"),
    ("Germany", "DE"),
    ("France", "FR"),
    ("Japan", "JP"),
    ("Nowhere", None),
]

CITIES = [
    (1, "Aachen", "Germany", 250000, 50.78, 6.08, 0),
    (2, "Berlin", "Germany", 3400000, 52.52, 13.40, 1),
    (3, "Lyon", "France", 500000, 45.76, 4.84, 0),
    (4, "Marseille", "France", 800000, 43.30, 5.37, 0),
    (5, "Paris", "France", 2100000, 48.86, 2.35, 1),
    (6, "Tokyo", "Japan", 8400000, 35.68, 139.69, 1),
    (7, "Washington", "USA", 550000, 38.91, -77.04, 1),
]


def log_text(rows=ROWS, fields=FIELDS) -> list[str]:
    """The log file's lines: header lines, tab-separated records, a close line."""
    lines = ["#separator \\x09", "#set_separator\t,", "#empty_field\t(empty)", "#unset_field\t-", "#path\tconn"]
    lines.append("#fields\t" + "\t".join(fields))
    lines += [r.replace(",", "\t") for r in rows]
    lines.append("#close\t2024-01-16-12-00-00")
    return lines


def log_lines_df(spark, name="sensor/conn.log", lines=None):
    lines = lines if lines is not None else log_text()
    return spark.createDataFrame(
        [(name, i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string"
    )


def reputation_df(spark, rows=REPUTATION):
    return spark.createDataFrame(rows, "ip string, country string, rating string")
