"""Working copies are found by every session until they are saved or reverted."""

import os

import pytest

from tablewright.plans.working_copies import EditedDataset
from tablewright.sources.pointers import ChangedMeanwhile, move_pointer, read_pointer
from tablewright.sources.sinks import path_exists


@pytest.fixture
def opened(spark, data_root, tmp_path):
    """Open the dataset as a new session does, which knows its name only."""
    return lambda: EditedDataset(spark, os.path.join(data_root, "sf0.001"), f"file://{tmp_path}/store")


def test_a_later_session_reverts_the_copy(spark, opened):
    saved, documents = opened().read().count(), opened().catalog().count()
    with pytest.raises(ValueError):
        opened().revert()
    first = opened()
    first.store_copy(first.read().where("row_index < 10"))
    assert opened().read().count() == 10 and opened().read_saved().count() == saved
    assert opened().catalog().where("is_copy and dataset_file_name = 'specimens_copy' and n_rows = 10").count() == 1
    table = first.current["copy"]
    opened().revert()
    assert opened().read().count() == saved and opened().catalog().count() == documents
    assert not path_exists(spark, table)


def test_a_later_session_edits_and_saves_the_copy(spark, opened):
    first = opened()
    first.store_copy(first.read().drop("notes"))
    later = opened()
    later.store_copy(later.read().where("row_index < 5"))
    assert "notes" in opened().read_saved().columns
    later.save()
    assert opened().read().count() == 5 and "notes" not in opened().read_saved().columns
    names = [r.dataset_file_name for r in opened().catalog().where("dataset_file_name in ('specimens', 'specimens_copy')").collect()]
    assert names == ["specimens"] and opened().unused_tables() == []
    with pytest.raises(ValueError):
        later.save()


def test_of_two_sessions_at_once_one_fails(spark, opened):
    one, other = opened(), opened()
    one.store_copy(one.read().where("row_index < 3"))
    with pytest.raises(ChangedMeanwhile):
        other.store_copy(other.read_saved().where("row_index < 7"))
    with pytest.raises(ValueError):
        other.save()
    assert opened().read().count() == 3 and opened().unused_tables() == []


def test_an_unfinished_change_is_no_change(spark, tmp_path):
    folder = f"file://{tmp_path}/pointer"
    assert read_pointer(spark, folder) == (0, {})
    move_pointer(spark, folder, 0, {"a": "é"})
    (tmp_path / "pointer" / "0000000002").write_text('{"a": ')
    assert read_pointer(spark, folder) == (2, {"a": "é"})
    assert move_pointer(spark, folder, 2, {"a": None}) == 3 and read_pointer(spark, folder) == (3, {"a": None})
