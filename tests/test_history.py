"""The history keeps every connection as it was first saved."""

from connlens.plans.history import add_to_history
from connlens.schemas import CONNECTION_COLUMNS, CONNECTION_SCHEMA
from connlens.sources.connections_store import read_rejects
from fixtures import reputation_df
from pyspark.sql.types import StringType, StructType

SCHEMA = StructType([*CONNECTION_SCHEMA.fields]).add("source_file", StringType())


def row(uid, file, rating=None, country=None, time="10:00:00", src="198.51.100.1"):
    """A made-up connection."""
    end = {"src": src, "is_local_src": False, "rating_src": rating, "country_src": country, "dst": "10.0.0.1", "is_local_dst": True}
    values = {"uid": uid, "date": "01.03.24", "time": time, "source_file": file} | end
    return tuple(values.get(f.name) for f in SCHEMA.fields)


def test_first_saved_row_stays(spark, tmp_path):
    folder, rep = str(tmp_path / "history"), reputation_df(spark)
    add = lambda *rows: {r.uid: r for r in add_to_history(spark.createDataFrame(rows, SCHEMA), rep, folder).collect()}
    found = add(
        row("a", "2.csv", "harmless", "FR"), row("a", "1.csv", None, "NA", "12:00:00"), row("a", "1.csv", None, "NA", None),
        row("b", "2.csv", "harmless", "FR"), row(None, "2.csv"), row("c", "2.csv", src="203.0.113.99"),
    )
    assert {u: (r.time, r.rating_src, r.country_src, r.rating_dst, r.source_file) for u, r in found.items()} == {
        "a": ("12:00:00", "malicious", "US", "local", "1.csv"),
        "b": ("10:00:00", "harmless", "FR", "local", "2.csv"),
        "c": ("10:00:00", None, None, "local", "2.csv"),
    }
    again = add(row("a", "0.csv", "harmless", "DE"), row("d", "0.csv"))
    assert again == found | {"d": again["d"]} and again["d"].country_src == "US"
    assert [(r.file, r.reason) for r in read_rejects(spark, folder).collect()] == [("2.csv", "no_uid")]
    assert set(CONNECTION_COLUMNS) < set(again["a"].asDict())
