from types import SimpleNamespace

import pytest

from tillsight.sources import files
from tillsight.sources.workspace import shared_root, stage


def test_stage_writes_under_shared_root(spark):
    staged_df = stage(spark.range(100))
    root = files.qualify_path(spark, shared_root(spark))
    assert staged_df.count() == 100
    assert all(
        files.qualify_path(spark, path).startswith(root)
        for path in staged_df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_shared_root_uses_configured_dir_or_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert (shared_root(configured_session), checkpoint_dirs) == (
        "hdfs:///shared",
        [None],
    )
    assert shared_root(SimpleNamespace(conf={}, sparkContext=context)).startswith(
        str(tmp_path)
    )


def test_truncated_json_metadata_is_treated_as_missing(spark, tmp_path):
    metadata_path = tmp_path / "note.json"
    files.write_json_metadata(spark, str(metadata_path), {"cutoff": -0.1 - 0.2})
    assert files.read_json_metadata(spark, str(metadata_path)) == {"cutoff": -0.1 - 0.2}
    (tmp_path / "cut.json").write_text(metadata_path.read_text()[:-1])
    assert (
        files.read_json_metadata(spark, f"{tmp_path}/cut.json")
        == files.read_json_metadata(spark, f"{tmp_path}/none.json")
        == {}
    )


def test_existing_folder_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_session_folder(spark, str(tmp_path))
