import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.linkage.components import connected_components
from starmart.runtime import scratch
from starmart.runtime.session import job_settings
from starmart.runtime.sizes import fits_broadcast
from starmart.runtime.threads import run_concurrently


def test_materialize_writes_under_scratch_root(spark):
    df = scratch.materialize(spark.range(5))
    root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    assert df.count() == 5
    assert all(
        root in Path(uri.removeprefix("file:")).parents for uri in df.inputFiles()
    )


def test_release_accepts_only_materialized_dataframes(spark):
    materialized_df = scratch.materialize(spark.range(5))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(str(scratch_dir)))
    scratch.release(materialized_df)
    assert not scratch_dir.exists()


def test_connected_components_keeps_only_final_iteration_output(spark):
    def list_scratch_dirs() -> set[Path]:
        return set(
            Path(scratch.get_scratch_root(spark).removeprefix("file:")).glob(
                "starmart/scratch-*"
            )
        )

    dirs_before = list_scratch_dirs()
    connected_components(spark.range(8).selectExpr("id", "id + 1 AS next"))
    assert len(list_scratch_dirs() - dirs_before) == 1


def test_job_settings_respect_user_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    configured_key = "spark.sql.shuffle.partitions"
    with job_settings(spark, {unset_key: "7", configured_key: "7"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("7", "8")
    assert unset_key not in spark.conf.getAll


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_scratch_root(session) == "hdfs:///shared"


def test_local_session_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_scratch_root(session)
        == scratch.get_scratch_root(session)
        == dirs[1]
    )
    assert Path(dirs[1]).parent == tmp_path


def test_fits_broadcast_requires_known_small_size_for_all_inputs(spark):
    small_df = spark.range(100_000)
    assert fits_broadcast(small_df.join(small_df, "id", "left"))
    assert not fits_broadcast(small_df.join(spark.range(10**9), "id", "left"))
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id long"))


def test_concurrent_steps_inherit_job_group_and_finish_before_error_is_raised(spark):
    context, groups = spark.sparkContext, []
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    steps = [
        lambda: 1 / 0,
        lambda: groups.append(context.getLocalProperty("spark.jobGroup.id")),
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert groups == ["nightly"]
