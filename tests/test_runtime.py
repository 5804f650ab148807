import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from cohortcast import filesystem, runtime
from cohortcast.errors import TooManyRowsError
from cohortcast.sources.arrow_cutting import typed_records
from cohortcast.sources.layouts import Field
from cohortcast.sources.tables import table_path
from tests.support import get_physical_plan


def make_mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        runtime.get_scratch_root(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(make_mock_cluster_session({}))


def test_local_checkpoint_dir_on_cluster_logs_warning(caplog):
    runtime.get_scratch_root(
        make_mock_cluster_session({"spark.checkpoint.dir": "file:///scratch"})
    )
    assert "unless every machine mounts it" in caplog.text


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), "numbers", max_rows=5)) == 5
    with pytest.raises(TooManyRowsError):
        runtime.collect_bounded(spark.range(6), "numbers", max_rows=5)


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(5, True), (6, False)])
def test_broadcasts_only_within_row_limit(spark, n_rows, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        runtime.broadcast_if_small(session.range(n_rows), max_rows=5), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == n_rows


def test_failed_step_removes_only_its_staging_dir(spark, tmp_path):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(InterruptedError), filesystem.draft_folder(
        spark, str(tmp_path), "draft"
    ) as staging_dir:
        filesystem.write_text(spark, f"{staging_dir.path}/half", "written")
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_table_path_escapes_traversal_globs_and_hidden_prefixes():
    segments = [
        table_path("out", name).removeprefix("out/")
        for name in ("", "%", "..", "../up", "_hidden", "a*")
    ]
    assert len(set(segments)) == len(segments)
    assert not [
        segment
        for segment in segments
        if "/" in segment or "*" in segment or segment[0] in "._"
    ]


def test_task_functions_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['cohortcast'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(
        partial(typed_records, fields=[Field("A", 1, 1, True)])
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, check=True, timeout=120
    )
