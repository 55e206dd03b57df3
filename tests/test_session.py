from types import SimpleNamespace

import pytest

from tapelake.errors import ConfigurationError
from tapelake.session import (
    materialize,
    run_concurrently,
    scratch_folder,
    shared_folder,
)
from tapelake.sources.warehouse import Warehouse


def make_session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folders=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"}
    )
    assert scratch_folder(cluster_session, "lake").startswith(
        "hdfs://shared/work/tapelake-lake-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_storage(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(make_session_stub(master, {}))
    with pytest.raises(ConfigurationError, match="embedded"):
        Warehouse.embedded(make_session_stub(master, {}))


def test_materialized_dataframe_is_independent_of_source(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "source")))
    spark.range(9).write.parquet(str(tmp_path / "source"), mode="overwrite")
    assert materialized_df.count() == 3


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
