from unittest import mock

import pytest

from tests.support import get_physical_plan
from tillhouse.runtime import (
    repartition_small_input,
    run_concurrently,
    new_scratch_folder,
    shared_folder,
    tidy_scratch,
    written,
)


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    assert shared_folder(session) == "hdfs:///shared"
    first, second = (new_scratch_folder(session, "job") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn", None))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("rows", "is_dealt_out"), [(10, False), (100_000, True), (10**12, False)]
)
def test_repartitions_only_medium_sized_inputs(spark, rows, is_dealt_out):
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in get_physical_plan(repartition_small_input(spark.range(rows)))
    ) == (is_dealt_out and has_multiple_cores)


def test_scratch_cleanup_removes_only_tables_created_in_context(spark, tmp_path):
    with mock.patch("tillhouse.runtime.shared_folder", return_value=str(tmp_path)):
        retained_df = written(spark.range(3), "kept")
        with pytest.raises(ZeroDivisionError), tidy_scratch():
            run_concurrently(spark, lambda: written(retained_df, "passing"))
            assert len(list(tmp_path.glob("*/*"))) == 2
            raise ZeroDivisionError
    assert [path.name.split("-")[0] for path in tmp_path.glob("*/*")] == ["kept"]
    assert retained_df.count() == 3
