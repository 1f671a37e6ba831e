"""Test warehouse, scratch and JDBC tables and the run log, with a focus on write failures."""

from __future__ import annotations

import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.functions.dates import Period
from tallyhouse.sources.dataset import SandboxWarehouse, read_table
from tallyhouse.sources.jdbc import JdbcDatabase, JdbcPartitionSpec
from tallyhouse.sources.paths import path_exists
from tallyhouse.sources.run_log import RunLog, read_log
from tallyhouse.sources.scratch import ScratchScope, materialize, get_shared_root
from tallyhouse.sources.warehouse import NULL_PARTITION, Warehouse
from tallyhouse.tables import BALANCES, BALANCE_HISTORY
from tests.support import expected_row_multiset, make_table_df, collect_row_multiset

UNPARTITIONED_TABLE = BALANCES.extended(name="unsliced", sliced_by=None)
ROWS = [("2018-01-01", 1, 1, 1), ("2018-01-02", 2, 2, 2), ("2018-01-03", 3, 3, 3)]


def _inject_task_failure(df):
    """Return a DataFrame that raises an error in the task that processes account 3."""
    return df.withColumn(
        "balance_out", expr("IF(account_rk = 3, raise_error('boom'), 0)")
    )


@pytest.mark.parametrize(
    "table", [BALANCES, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
class TestReplace:
    def test_failed_write_preserves_existing_rows(self, spark, warehouse, table):
        warehouse.replace(table, make_table_df(spark, table, ROWS))
        with pytest.raises(Exception, match="boom"):
            warehouse.replace(table, _inject_task_failure(warehouse.read(table)))
        assert collect_row_multiset(warehouse.read(table)) == expected_row_multiset(
            table, ROWS
        )

    def test_table_can_be_overwritten_with_subset_of_itself(
        self, spark, warehouse, table
    ):
        warehouse.replace(table, make_table_df(spark, table, ROWS))
        assert (
            warehouse.replace(table, warehouse.read(table).where("account_rk > 1")) == 2
        )
        assert collect_row_multiset(warehouse.read(table)) == expected_row_multiset(
            table, ROWS[1:]
        )
        assert (
            warehouse.replace(table, warehouse.read(table).where("account_rk > 9")) == 0
        )
        assert warehouse.read(table).isEmpty()

    def test_rows_are_readable_from_new_namespace(self, spark, warehouse, table):
        warehouse.replace(table, make_table_df(spark, table, ROWS))
        warehouse.replace(table, make_table_df(spark, table, ROWS[:1]))
        warehouse.append(table, make_table_df(spark, table, ROWS[:2]))
        reopened = Warehouse(spark, warehouse.root, f"other_{uuid.uuid4().hex}_")
        assert collect_row_multiset(reopened.read(table)) == expected_row_multiset(
            table, ROWS[:1] + ROWS[:2]
        )


def test_partition_overwrite_replaces_or_drops_only_specified_partitions(
    spark, warehouse
):
    warehouse.replace(BALANCES, make_table_df(spark, BALANCES, ROWS))
    new_rows = [("2018-01-01", 9, 9, 9)]
    days = Period(date(2018, 1, 1), date(2018, 1, 2))
    warehouse.replace_slices(BALANCES, make_table_df(spark, BALANCES, new_rows), days)
    assert collect_row_multiset(warehouse.read(BALANCES)) == expected_row_multiset(
        BALANCES, new_rows + ROWS[2:]
    )
    assert warehouse.slices(BALANCES) == {"2018-01-01", "2018-01-03"}


def test_null_partition_can_be_overwritten_and_dropped(spark, warehouse):
    null_date_rows = [(None, 4, 4, 4), (None, 5, 5, 5)]
    for _ in range(2):
        warehouse.replace(
            BALANCES, make_table_df(spark, BALANCES, ROWS + null_date_rows)
        )
    assert collect_row_multiset(warehouse.read(BALANCES)) == expected_row_multiset(
        BALANCES, ROWS + null_date_rows
    )
    row_counts = warehouse.replace_slices(
        BALANCES, make_table_df(spark, BALANCES, null_date_rows), [None]
    )
    assert row_counts == {NULL_PARTITION: 2}
    warehouse.replace(BALANCES, make_table_df(spark, BALANCES, ROWS[:1]))
    reopened = Warehouse(spark, warehouse.root, f"other_{uuid.uuid4().hex}_")
    assert warehouse.slices(BALANCES) == reopened.slices(BALANCES) == {"2018-01-01"}
    assert collect_row_multiset(reopened.read(BALANCES)) == expected_row_multiset(
        BALANCES, ROWS[:1]
    )


def test_warehouses_with_different_roots_cannot_share_namespace(spark, tmp_path):
    prefix = f"shared_{uuid.uuid4().hex}_"
    for _ in range(2):
        Warehouse(spark, str(tmp_path / "first bank"), prefix).create(BALANCES)
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse(spark, str(tmp_path / "second bank"), prefix).create(BALANCES)


def test_sandbox_preserves_source_dataset_and_drops_its_namespaces(spark, awkward_dir):
    original_count = read_table(spark, awkward_dir, BALANCE_HISTORY).count()
    namespaces = collect_row_multiset(spark.sql("SHOW DATABASES"))
    with SandboxWarehouse(spark, awkward_dir) as sandbox:
        sandbox.append(
            BALANCE_HISTORY, make_table_df(spark, BALANCE_HISTORY, [(1, None, 1, 1)])
        )
        result = sandbox.read(BALANCE_HISTORY)
    assert result.count() == original_count + 1
    assert read_table(spark, awkward_dir, BALANCE_HISTORY).count() == original_count
    assert collect_row_multiset(spark.sql("SHOW DATABASES")) == namespaces


def test_scratch_scope_deletes_tables_on_exit_unless_retained(spark):
    with ScratchScope(spark) as scope:
        temp_df = materialize(spark.range(3))
        retained_df = scope.keep(temp_df)
    assert get_shared_root(spark) in retained_df.inputFiles()[0]
    assert not any(path_exists(spark, file) for file in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_root_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_root(session) == get_shared_root(session)
    assert get_shared_root(session).startswith(f"file:{tmp_path}/")


def test_scratch_scope_can_release_intermediate_tables(spark):
    with ScratchScope(spark) as scope:
        previous_df = materialize(spark.range(3))
        latest_df = materialize(spark.range(4))
        scope.release_all_but(latest_df)
        assert not any(path_exists(spark, file) for file in previous_df.inputFiles())
        assert latest_df.count() == 4


def test_start_entry_overwrites_previous_log_before_job_runs(warehouse):
    for message in ("first", "second"):
        with RunLog(warehouse, "job", starts={BALANCES: message}) as log:
            entries = read_log(warehouse, "job").select(
                "step", "specification", "table_name"
            )
            assert entries.collect() == [("start", message, BALANCES.name)]
            log.record("finish", "done")


def test_run_clears_only_its_own_log_and_records_failure(warehouse):
    for job in ("one", "other"):
        with RunLog(warehouse, job) as log:
            log.record("finish", "done")
    with pytest.raises(ValueError, match="boom"), RunLog(warehouse, "one") as log:
        log.record("start", "again")
        raise ValueError("boom")
    entries = (
        read_log(warehouse, "one").orderBy("entry_no").select("step", "specification")
    )
    assert entries.collect() == [("start", "again"), ("failed", "ValueError: boom")]
    assert read_log(warehouse, "other").count() == 1


def test_jdbc_replace_is_atomic_and_lossless(spark, database):
    expected_rows = [
        *ROWS,
        ("2019-06-01", 2**62, "999999999999999.99999999", None),
        (None, 5, 0, 0),
    ]
    database.replace("balances", make_table_df(spark, BALANCES, ROWS))
    database.replace("balances", make_table_df(spark, BALANCES, expected_rows))
    with pytest.raises(Exception, match="boom"):
        database.replace(
            "balances",
            _inject_task_failure(materialize(make_table_df(spark, BALANCES, ROWS))),
        )
    actual_df = database.read(
        "balances", JdbcPartitionSpec("on_date", "2018-01-01", "2018-01-31")
    )
    assert collect_row_multiset(actual_df) == expected_row_multiset(
        BALANCES, expected_rows
    )
    remaining_tables = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert remaining_tables.collect() == [("BALANCES",)]


def test_jdbc_replace_rejects_duplicates_from_task_retry(spark, database, monkeypatch):
    database.replace("balances", make_table_df(spark, BALANCES, ROWS))
    original_append = JdbcDatabase._append
    monkeypatch.setattr(
        JdbcDatabase,
        "_append",
        lambda *args: (original_append(*args), original_append(*args)),
    )
    with pytest.raises(RuntimeError, match="staged 2 rows"):
        database.replace("balances", make_table_df(spark, BALANCES, ROWS[:1]))
    assert collect_row_multiset(database.read("balances")) == expected_row_multiset(
        BALANCES, ROWS
    )


def test_jdbc_replace_preserves_existing_rows_when_insert_fails(spark, database):
    database.replace("numbers", spark.range(3).selectExpr("int(id) AS n"))
    with pytest.raises(Exception, match="outside the range"):
        database.replace("numbers", spark.range(1).selectExpr(f"{2**40} AS n"))
    assert database.read("numbers").count() == 3


def test_jdbc_read_partitions_by_first_column_with_wide_range(spark, database):
    df = spark.range(100).selectExpr("DATE'2018-01-01' AS on_date", "id AS account_rk")
    database.replace("numbers", df)
    partition_spec = database.find_split("numbers")
    assert partition_spec == ("account_rk", 0, 99)
    partition_sizes = (
        database.read("numbers", partition_spec)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == database.connections
        and sum(size for _, size in partition_sizes) == 100
    )
