"""Tests for stored tables and run directories, covering metadata and recovery from interrupted writes."""

import uuid
from datetime import date

import pytest

from tests.support import create_df, collect_sorted
from tickloom.plans.compaction import compact_table
from tickloom.plans.evaluation import archive_forecasts
from tickloom.sources.inputs import SCHEMAS
from tickloom.sources.runs import RunStore
from tickloom.sources.tables import (
    DuplicateKeyError,
    KeyedTable,
    Layout,
    TableLookupError,
    create_table,
    create_scratch_database,
    open_table,
)
from tickloom.workspace import escaped, materialize_to_parquet

SCHEMA = "day date, code string, value int"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
EXISTING_ROWS = [(JANUARY, "a", 1), (JANUARY, "b", 2), (FEBRUARY, "a", 3)]


@pytest.fixture
def keyed(spark, database):
    table = create_table(
        spark,
        f"{database}.keyed",
        SCHEMA,
        Layout(key=["day", "code"], date_column="day"),
    )
    table.upsert(create_df(spark, EXISTING_ROWS, SCHEMA))
    return table


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(spark, keyed):
    unaffected_files = [path for path in keyed.rows().inputFiles() if "2024-02" in path]
    batch_df = create_df(
        spark, [(JANUARY, "a", None), (MARCH, "a", 4), (None, None, 5)], SCHEMA
    )
    for _ in range(2):
        assert keyed.upsert(batch_df) == 3
        assert collect_sorted(keyed.rows()) == [
            (JANUARY, "a", None),
            *EXISTING_ROWS[1:],
            (MARCH, "a", 4),
            (None, None, 5),
        ]
    assert keyed.upsert(batch_df.limit(0)) == 0
    assert unaffected_files and set(unaffected_files) < set(keyed.rows().inputFiles())


def test_batch_with_duplicate_key_raises_and_leaves_table_unchanged(spark, keyed):
    batch_df = create_df(
        spark, [(MARCH, "x", 1), (MARCH, "x", 2), (JANUARY, "a", 9)], SCHEMA
    )
    for write in (keyed.upsert, keyed.append_missing):
        with pytest.raises(DuplicateKeyError, match="2024-03-01"):
            write(batch_df)
    assert collect_sorted(keyed.rows()) == EXISTING_ROWS


def test_interrupted_upsert_loses_no_rows_and_completes_on_retry(
    spark, keyed, monkeypatch
):
    batch_df = create_df(spark, [(JANUARY, "a", 10), (FEBRUARY, "a", 30)], SCHEMA)
    original_switch = KeyedTable._switch

    def fail_on_february(table, period, folder):
        if period == "2024-02":
            raise InterruptedError
        original_switch(table, period, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_switch", fail_on_february)
        keyed.upsert(batch_df)
    assert [value for *_, value in collect_sorted(keyed.rows())] == [10, 2, 3]
    keyed.upsert(batch_df)
    assert [value for *_, value in collect_sorted(keyed.rows())] == [10, 2, 30]


def test_upsert_does_not_overwrite_newer_version(spark, keyed):
    keyed.upsert(
        create_df(spark, [(JANUARY, "a", 5), (JANUARY, "b", 0)], SCHEMA),
        newest_by=["value"],
    )
    assert [value for *_, value in collect_sorted(keyed.rows())] == [5, 2, 3]


def test_append_missing_casts_to_table_schema_and_keeps_existing_files(spark, keyed):
    original_files = set(keyed.rows().inputFiles())
    rows = [("2024-1-1", "a", "9"), ("2024-01-01", "A", "7"), ("2024-03-01", "a", "8")]
    batch_df = create_df(spark, rows, "day string, code string, value string")
    assert [keyed.append_missing(batch_df), keyed.append_missing(batch_df)] == [2, 0]
    assert collect_sorted(keyed.rows()) == [
        (JANUARY, "A", 7),
        *EXISTING_ROWS,
        (MARCH, "a", 8),
    ]
    assert original_files < set(keyed.rows().inputFiles())


def test_upsert_rejects_schema_mismatch(spark, keyed):
    with pytest.raises(ValueError, match="no column other"):
        keyed.upsert(create_df(spark, [], f"{SCHEMA}, other int"))
    with pytest.raises(ValueError, match="need the column code"):
        keyed.upsert(create_df(spark, [], "day date"))


def test_upsert_without_key_appends_and_append_is_idempotent_per_load_id(
    spark, database
):
    table = create_table(spark, f"{database}.log", SCHEMA)
    batch_df = create_df(spark, EXISTING_ROWS, SCHEMA)
    assert table.upsert(batch_df) == 3
    assert [
        table.append(batch_df, "it's 1"),
        table.append(batch_df, "it's 1"),
        table.append(batch_df.limit(0)),
    ] == [3, 0, 0]
    assert collect_sorted(table.current()) == sorted(EXISTING_ROWS * 2)


def test_failed_append_commits_no_rows(spark, database):
    table = create_table(spark, f"{database}.log", "value bigint")
    with pytest.raises(Exception, match="task failure"):
        table.append(
            spark.range(0, 80, 1, 8).selectExpr(
                "if(id = 79, raise_error('task failure'), id) AS value"
            )
        )
    assert table.is_empty() and table.rows().count() == 0


def test_versioned_table_returns_latest_row_per_key(spark, database):
    table = create_table(
        spark, f"{database}.versions", SCHEMA, Layout(["day", "code"], ["value"], "day")
    )
    assert table.latest_date() is None and table.current().schema == table.schema
    table.append(create_df(spark, EXISTING_ROWS, SCHEMA))
    table.append(create_df(spark, [(JANUARY, "a", 5), (JANUARY, "b", 0)], SCHEMA))
    assert collect_sorted(table.current()) == [(JANUARY, "a", 5), *EXISTING_ROWS[1:]]
    assert collect_sorted(table.current(since=date(2024, 1, 2))) == EXISTING_ROWS[2:]
    assert table.latest_date() == FEBRUARY
    assert collect_sorted(table.describe(), "position") == [
        ("day", 1, "date", 1, False, 5),
        ("code", 2, "string", 2, False, 5),
        ("value", 3, "int", None, True, 5),
    ]


def test_compact_preserves_current_rows_and_deletes_no_files(spark, database):
    table = create_table(
        spark, f"{database}.versions", SCHEMA, Layout(["day", "code"], ["value"], "day")
    )
    table.append(create_df(spark, EXISTING_ROWS, SCHEMA), "a/b=c")
    table.append(create_df(spark, [(JANUARY, "a", 5)], SCHEMA))
    current_rows = collect_sorted(table.current())
    assert table.unused_folders() == []
    table.compact()
    assert collect_sorted(table.rows()) == current_rows
    assert (
        spark.read.parquet(*table.unused_folders(), recursiveFileLookup=True).count()
        == 4
    )


def test_create_table_raises_on_orphaned_data_files(spark, database, keyed):
    spark.sql(f"DROP TABLE {keyed.name}")
    with pytest.raises(FileExistsError, match="persistent"):
        create_table(spark, f"{database}.keyed", SCHEMA)


def test_create_table_preserves_existing_rows_and_layout(spark, database, keyed):
    existing_table = create_table(spark, f"{database}.keyed", "other int")
    assert list(existing_table.layout.key) == ["day", "code"]
    assert collect_sorted(existing_table.rows()) == EXISTING_ROWS


def test_open_table_rejects_missing_or_ambiguous_name(spark, database):
    name = f"table_{uuid.uuid4().hex}"
    for missing_name in (name, f"{database}.{name}", f"no_database.{name}"):
        with pytest.raises(TableLookupError, match="no table"):
            open_table(spark, missing_name)
    assert create_table(spark, f"{database}.{name}", SCHEMA) == open_table(spark, name)
    create_table(spark, f"{create_scratch_database(spark)}.{name}", SCHEMA)
    with pytest.raises(TableLookupError, match="ambiguous"):
        open_table(spark, name)


def test_rewriting_run_replaces_only_that_run_and_only_on_commit(spark, tmp_path):
    def create_points_df(*predictions):
        rows = [
            {"run_id": run_id, "pred": pred, "actual": 1.0}
            for run_id, pred in predictions
        ]
        return create_df(spark, rows, SCHEMAS["forecast_points"])

    output_dir = tmp_path / "out[1]"
    store = RunStore(spark, str(output_dir))
    archive_forecasts(create_points_df(("a", 2.0), ("a", 4.0), ("A", 5.0)), store)
    archive_forecasts(create_points_df(("a", 7.0)), store)
    assert (
        spark.read.schema("pred double")
        .parquet(escaped(store.folder))
        .filter("part = 'points'")
        .count()
        == 2
    )
    store.new_attempt().save("points", create_points_df(("A", 0.0)))
    assert collect_sorted(store.load("points", "run_id string, pred double")) == [
        ("A", 5),
        ("a", 7),
    ]
    assert collect_sorted(store.load("metrics", "run_id string, mae double")) == [
        ("A", 4),
        ("a", 6),
    ]
    assert store.load("points", "run_id string", "absent").isEmpty()
    assert collect_sorted(store.load("points", "run_id string", "a")) == [("a",)]
    assert len(list(output_dir.glob("run=*"))) == 2


def test_run_round_trips_with_or_without_preassigned_id(spark, tmp_path):
    store = RunStore(spark, f"{tmp_path}/out[1]")
    run_id = "it's 100%/한"
    for pred, attempt in enumerate([store.new_attempt(), store.new_attempt(run_id)]):
        saved_df = attempt.save(
            "points", create_df(spark, [(run_id, pred)], "run_id string, pred int")
        )
        attempt.finish([run_id])
        assert (
            collect_sorted(saved_df)
            == collect_sorted(store.load("points", saved_df.schema))
            == [(run_id, pred)]
        )


def test_output_can_be_overwritten_after_failed_or_successful_write(spark, tmp_path):
    output_dir = f"{tmp_path}/out[1]"
    assert collect_sorted(materialize_to_parquet(spark.range(1), output_dir)) == [(0,)]
    with pytest.raises(Exception, match="task failure"):
        materialize_to_parquet(
            spark.range(0, 8, 1, 8).selectExpr(
                "if(id = 7, raise_error('task failure'), id) AS id"
            ),
            output_dir,
        )
    assert collect_sorted(spark.read.parquet(escaped(output_dir))) == [(0,)]
    assert collect_sorted(materialize_to_parquet(spark.range(5, 7), output_dir)) == [
        (5,),
        (6,),
    ]
    assert len(list(tmp_path.glob("_replaced/*"))) == 1


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        materialize_to_parquet(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(("grain", "periods"), [("year", 1), ("month", 2), ("day", 4)])
def test_parallel_append_writes_one_file_per_date_partition(
    spark, database, grain, periods
):
    table = create_table(
        spark,
        f"{database}.versions",
        SCHEMA,
        Layout(["day", "code"], ["value"], "day", grain),
    )
    day_expr = "date_add(DATE '2024-01-30', int(id % 4)) AS day"
    assert (
        table.append(
            spark.range(0, 400, 1, 16).selectExpr(
                day_expr, "string(id) AS code", "1 AS value"
            )
        )
        == 400
    )
    assert len(table.rows().inputFiles()) == periods
    assert table.rows(since=FEBRUARY).count() == 200 and table.latest_date() == date(
        2024, 2, 2
    )


def test_compact_skips_partitions_below_min_loads(spark, database):
    table = create_table(
        spark, f"{database}.versions", SCHEMA, Layout(["day", "code"], ["value"], "day")
    )
    table.append(create_df(spark, EXISTING_ROWS, SCHEMA))
    table.append(create_df(spark, [(JANUARY, "a", 5)], SCHEMA))
    table.compact(min_loads=2)
    assert collect_sorted(table.rows()) == [(JANUARY, "a", 5), *EXISTING_ROWS[1:]]
    assert [path.rpartition("=")[2] for path in table.unused_folders()] == [
        "2024-01"
    ] * 2


def test_compaction_deletes_own_stale_files_and_only_reports_those_of_earlier_writers(
    spark, database
):
    earlier_table = create_table(
        spark, f"{database}.versions", SCHEMA, Layout(["day", "code"], ["value"], "day")
    )
    earlier_table.append(create_df(spark, [(JANUARY, "a", 5)], SCHEMA))
    table = open_table(spark, f"{database}.versions")
    table.append(
        create_df(spark, [*EXISTING_ROWS, EXISTING_ROWS[0], EXISTING_ROWS[2]], SCHEMA)
    )
    assert collect_sorted(compact_table(table)) == [
        (JANUARY, "a", 2),
        (FEBRUARY, "a", 1),
    ]
    current_rows = [(JANUARY, "a", 5), *EXISTING_ROWS[1:]]
    assert collect_sorted(table.rows()) == current_rows
    assert collect_sorted(
        spark.read.parquet(table.location, recursiveFileLookup=True)
    ) == [current_rows[0], *current_rows]
    assert [earlier_table.writer in path for path in table.unused_folders()] == [True]

    compacted_files = set(table.rows().inputFiles())
    assert (
        compact_table(table).isEmpty()
        and set(table.rows().inputFiles()) == compacted_files
    )


def test_retry_completes_compaction_interrupted_before_dropping_old_loads(
    spark, database
):
    table = create_table(
        spark, f"{database}.versions", SCHEMA, Layout(["code"], ["value"], "day")
    )
    assert compact_table(table).isEmpty()
    table.append(create_df(spark, EXISTING_ROWS, SCHEMA))
    table.append(table.current())
    assert collect_sorted(table.current()) == EXISTING_ROWS[1:]
    compact_table(table)
    assert (
        collect_sorted(spark.read.parquet(table.location, recursiveFileLookup=True))
        == collect_sorted(table.rows())
        == EXISTING_ROWS[1:]
    )
