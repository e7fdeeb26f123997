"""Re-layout keeps rows and metadata, prunes partitions and refuses to overwrite its source."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pressline.operators import layout


@pytest.fixture(scope="module")
def events(spark):
    rows = [(i, dt.datetime(2024, 1, 1 + i % 5, i % 24), ["view", "buy", None][i % 3]) for i in range(60)]
    rows.append((999, None, "view"))
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, event_type string")
    df.createOrReplaceTempView("events_src")
    return df


def test_relayout_keeps_rows_metadata_and_prunes(spark, events, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lay LOCATION '{scratch}/lay.db'")
    meta = layout.TableMetadata(
        comments={"event_id": "k", "event_type": "it's the kind"},
        defaults={"event_type": "'view'"},
        properties={"team": "x"},
        comment="tc",
    )
    out = layout.relayout_table(spark, "events_src", "lay.events_by_day", f"{scratch}/data", "ts", ["event_type"],
                                meta, "ts_day")
    assert out.count() == 61
    check = layout.verify_relayout(events, out.select("event_id", "ts", "event_type", "ts_day"), "ts_day").first()
    assert (check["missing_rows"], check["extra_rows"], check["partitions"]) == (0, 0, 6)
    schema = {f.name: f for f in spark.table("lay.events_by_day").schema.fields}
    assert schema["event_type"].metadata.get("comment") == "it's the kind"
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES lay.events_by_day").collect()}
    assert props["team"] == "x"
    desc = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED lay.events_by_day").collect()}
    assert desc["Comment"] == "tc"
    day = spark.table("lay.events_by_day").where(F.col("ts_day") == F.lit("2024-01-02").cast("date"))
    assert "PartitionFilters: [isnotnull(ts_day" in day._jdf.queryExecution().executedPlan().toString()
    assert day.count() == 12


def test_relayout_rejects_same_table(spark, events, scratch):
    with pytest.raises(ValueError):
        layout.relayout_table(spark, "events_src", "EVENTS_SRC", f"{scratch}/d", "ts", ["event_type"])


def test_literal_text():
    assert layout.literal_text('"Brew \\"b\\""') == 'Brew "b"'
    assert layout.literal_text("'x'") == "x"
    assert layout.literal_text("TIMESTAMP \"2030\"") == 'TIMESTAMP "2030"'


def test_relayout_refuses_to_drop_a_managed_target(spark, events, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS lay2 LOCATION '" + scratch + "/lay2.db'")
    spark.sql("CREATE TABLE lay2.kept (x INT) USING parquet")
    spark.sql("INSERT INTO lay2.kept VALUES (1)")
    with pytest.raises(ValueError):
        layout.relayout_table(spark, "events_src", "lay2.kept", f"{scratch}/d2", "ts", ["event_type"])
    assert spark.table("lay2.kept").count() == 1


def test_every_written_file_is_sorted_by_the_cluster_column(spark, events, scratch):
    import glob

    import pyarrow.parquet as pq

    spark.sql(f"CREATE DATABASE IF NOT EXISTS lay3 LOCATION '{scratch}/lay3.db'")
    layout.relayout_table(spark, "events_src", "lay3.sorted", f"{scratch}/data3", "ts", ["event_type"],
                          day_col="ts_day")
    files = glob.glob(f"{scratch}/data3/*/ts_day=*/*.parquet")
    assert files
    for path in files:
        kinds = pq.ParquetFile(path).read(columns=["event_type"]).column("event_type").to_pylist()
        key = [(k is not None, k or "") for k in kinds]
        assert key == sorted(key)
