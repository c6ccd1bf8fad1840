"""Test atomic warehouse steps and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count, raise_error

from cursus.model import CLIENTS, SESSIONS
from cursus.plans.expiry import find_expired_versions
from cursus.sources import filesystem, scratch
from cursus.sources.layout import Layout
from cursus.sources.warehouse import Warehouse
from tests.support import rows
from tests.support.tables import write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        db_clients=[rows.client(1), rows.client(2)],
        db_sessions=[rows.session(1)],
    )
    return Warehouse.for_job(spark, data_dir, str(tmp_path / "out"))


def uri_to_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_step_is_invisible_until_commit_and_other_tables_fall_back_to_base(
    spark, warehouse
):
    with warehouse.step("shrink", token="a") as step:
        step.write(CLIENTS, warehouse.read(CLIENTS).filter("id = 1"), kept=count("*"))
        assert warehouse.read(CLIENTS).count() == 2
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.read(CLIENTS).count(), reopened.read(SESSIONS).count()) == (1, 1)
    assert reopened.last_step.figures == {"kept": 1}
    assert reopened.finished("shrink", "a") and not reopened.finished("shrink", "b")


def test_failed_step_commits_no_tables(spark, warehouse):
    with pytest.raises(Exception, match="disk full"), warehouse.step("broken") as step:
        step.write(CLIENTS, warehouse.read(CLIENTS).limit(0))
        step.write(
            SESSIONS,
            warehouse.read(SESSIONS).withColumn("code", raise_error("disk full")),
        )
    assert Warehouse(spark, warehouse.root).history() == []
    assert warehouse.read(CLIENTS).count() == 2


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.step("slow"):
        with Warehouse(spark, warehouse.root).step("quick"):
            pass
    assert [step.name for step in Warehouse(spark, warehouse.root).history()] == [
        "quick"
    ]


def test_expired_versions_include_overwritten_tables_but_not_appended_parts(
    spark, warehouse
):
    for _ in range(2):
        with warehouse.step("again") as step:
            step.write("latest", spark.range(3))
            step.append("log", spark.range(3))
    assert (warehouse.read("latest").count(), warehouse.read("log").count()) == (3, 6)
    [superseded] = (uri_to_path(path) for path, _ in find_expired_versions(warehouse))
    assert superseded.match("00000001-again-*/latest.parquet") and superseded.exists()


def test_listing_expired_versions_reads_only_latest_commit_record_on_driver(
    spark, warehouse, monkeypatch
):
    for _ in range(4):
        with warehouse.step("again") as step:
            step.write("latest", spark.range(1))
    opened_paths, read_text = [], filesystem.read_text
    monkeypatch.setattr(
        filesystem,
        "read_text",
        lambda spark, path: opened_paths.append(path) or read_text(spark, path),
    )
    assert find_expired_versions(warehouse) == [
        (folder, "superseded") for folder in warehouse.own_folders[:-1]
    ]
    assert [uri_to_path(path).name for path in opened_paths] == ["00000004.json"]


def test_log_is_compacted_to_stay_within_max_parts(spark, warehouse, monkeypatch):
    monkeypatch.setattr("cursus.sources.warehouse.MAX_LOG_PARTS", 3)
    for step_no in range(1, 8):
        with warehouse.step("log") as step:
            step.append("log", spark.range(step_no, step_no + 1))
        assert Warehouse(spark, warehouse.root).last_step.number == step_no
    assert len(warehouse.paths("log")) <= 3
    assert sorted(row.id for row in warehouse.read("log").collect()) == list(
        range(1, 8)
    )


def test_replace_rejects_rows_outside_selected_partitions(spark, warehouse):
    with warehouse.step("slice") as step:
        step.create("numbers", Layout(slice_of="id % 2"))
        step.write("numbers", spark.range(4))
    with pytest.raises(ValueError, match="outside the slices"), warehouse.step(
        "spill"
    ) as step:
        step.replace(warehouse.around("numbers", spark.range(1)), spark.range(2))


def test_step_cleans_up_only_tables_staged_inside_it(spark, warehouse):
    previously_staged_df = scratch.stage(spark.range(1))
    with warehouse.step("work"):
        step_files = [
            uri_to_path(file)
            for staged_df in scratch.stage_all(spark.range(1), spark.range(2))
            for file in staged_df.inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in step_files
        )
    assert step_files and not any(file.exists() for file in step_files)
    assert previously_staged_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_spark)
