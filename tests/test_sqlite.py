import math
import sqlite3
from contextlib import closing
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.awkward import make_listing
from tests.support import create_arrow_table, create_df, collect_sorted, write_inputs
from tickloom.plans.listings import relational_table_extract
from tickloom.session import fits_broadcast
from tickloom.sources.jdbc import get_session_database
from tickloom.sources.sqlite import SqliteDatabase

DAYS = [date(2024, 1, day) for day in range(1, 8)]


@pytest.fixture
def source(tmp_path):
    return SqliteDatabase(
        str(tmp_path / "my data.sqlite"), rows_per_task=10, rows_per_trip=3
    )


@pytest.mark.parametrize("split_by", [None, "day", "price"])
def test_round_trip_preserves_values_and_duplicates(spark, source, split_by):
    schema = 'id int, `a "text"` string, amount bigint, price double, day date, stamp timestamp_ntz'
    rows = [
        (
            1,
            "000010",
            2**63 - 1,
            0.1,
            date(1, 1, 1),
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        (2, "한글 'quoted' ", -(2**63), math.nan, date(9999, 12, 31), None),
        (3, "NaN", 2**53 + 1, -math.inf, date(1582, 10, 10), datetime(1969, 12, 31)),
        (4, "", 0, 3.0, date(1, 1, 1), None),
        (5, None, None, None, None, None),
    ]
    input_df = create_df(spark, rows, schema).coalesce(2)
    for _ in range(2):
        source.append(input_df, "order")
    stored_df = source.read(spark, "order", split_by)
    assert stored_df.schema == input_df.schema
    assert repr(collect_sorted(stored_df, "id")) == repr(
        [row for row in rows for _ in range(2)]
    )


def test_parallel_write_and_partitioned_read(spark, source):
    rows = [(row_id, DAYS[row_id % 7]) for row_id in range(205)]
    source.append(create_df(spark, rows, "id int, day date").repartition(12), "bars")
    stored_df = source.read(spark, "bars", "day")
    day_col = F.col("day")
    assert stored_df.rdd.getNumPartitions() >= 21 and not fits_broadcast(stored_df)
    assert (
        collect_sorted(
            stored_df.filter(day_col >= DAYS[3]).union(
                stored_df.filter(day_col < DAYS[3])
            )
        )
        == rows
    )


def test_read_rejects_string_partition_column(spark, source):
    source.append(create_df(spark, [("000010",), ("10",)], "code string"), "codes")
    with pytest.raises(TypeError, match="code is a text"):
        source.read(spark, "codes", "code")


def test_read_pushes_down_date_filter_and_prunes_columns(spark, source):
    # The strings in the numeric columns are deliberately invalid: fetching one raises an error.
    with closing(sqlite3.connect(source.path)) as connection, connection:
        connection.execute("CREATE TABLE bars (day DATE, close REAL, extra REAL)")
        connection.execute(
            "INSERT INTO bars VALUES ('2024-01-01', 'broken', 0), ('2024-01-02', 1.5, 'broken')"
        )
    stored_df = source.read(spark, "bars", "day", ["DAY", "close"])
    assert collect_sorted(stored_df.filter(F.col("day") >= DAYS[1])) == [(DAYS[1], 1.5)]
    with pytest.raises(Exception, match="broken"):
        stored_df.collect()


def test_insert_is_idempotent_on_task_retry(spark, source):
    source.append(create_df(spark, [], "id int"), "ids")
    assert collect_sorted(source.read(spark, "ids", "id")) == []
    for partition_id in ("first", "first", "second"):
        source._insert(
            create_arrow_table([(1,)], "id int").to_batches(),
            StructType.fromDDL("id int"),
            "ids",
            partition_id,
        )
    assert collect_sorted(source.read(spark, "ids", "id")) == [(1,), (1,)]


def test_cluster_session_creates_new_database_in_shared_directory(
    spark, tmp_path, monkeypatch, as_if_on_a_cluster
):
    monkeypatch.setattr(
        "tickloom.workspace.shared_folder", lambda _: f"file://{tmp_path}/our files"
    )
    first_db = get_session_database(spark)
    second_db = get_session_database(spark)
    assert first_db.path.startswith(f"{tmp_path}/our files/") and first_db != second_db
    # Placeholder URL; no connection is made.
    monkeypatch.setattr(
        "tickloom.workspace.shared_folder",
        lambda _: "http://storage.example.com/shared",
    )
    with pytest.raises(RuntimeError, match="spark.tickloom.jdbcUrl"):
        get_session_database(spark)


def test_extracts_listings_on_cluster_without_database_server(
    spark, tmp_path, as_if_on_a_cluster
):
    name = "한글 'quoted' "
    listing_date = date(2001, 1, 2)
    listings = [
        *(make_listing(day, "000010", name=name) for day in DAYS[1:]),
        make_listing(DAYS[0], "000010", name=None, par=None),
        make_listing(
            DAYS[0], "000005", name="", market="KOSDAQ", par="0500", listing_date=None
        ),
        make_listing(DAYS[0], "000020", share_class="보통주 "),
        make_listing(DAYS[0], "000030", market="kospi"),
        make_listing(DAYS[0], "000040", security_type=None),
    ]
    assert collect_sorted(
        relational_table_extract(spark, write_inputs(tmp_path, listings=listings))
    ) == [
        (1, "000005", "", "KOSDAQ", "0500", None),
        (2, "000010", name, "KOSPI", "500", listing_date),
        (3, "000010", None, "KOSPI", None, listing_date),
    ]
