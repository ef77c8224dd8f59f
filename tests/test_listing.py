"""Tests for recursive listing of source files."""

import pytest

from tests.compare import assert_rows
from tillroll.sources.task_files import list_files


def test_recursive_listing_skips_hidden_files_and_other_extensions(spark, tmp_path):
    included_files = {
        "top.csv": "abc",
        "2024/03 %20/EMPTY.CSV": "",
        "2024/04/é.csv": "a",
        "folder.csv/inner.csv": "ab",
    }
    excluded_files = dict.fromkeys(
        ["notes.txt", ".draft.csv", "_unfinished/late.csv", "2024/.cache/old.csv"], "a"
    )
    for name, text in (included_files | excluded_files).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    expected = [
        (name, f"file:{tmp_path}/{name}", len(text))
        for name, text in included_files.items()
    ]
    assert_rows(list_files(spark, f"{tmp_path}/", ".csv"), expected)


def test_single_file_path_bypasses_name_filters(spark, tmp_path):
    (file := tmp_path / "_export.txt").write_text("abc")
    assert_rows(list_files(spark, str(file), ".csv"), [(file.name, f"file:{file}", 3)])


@pytest.mark.parametrize("source", ["absent", "empty"])
def test_missing_or_empty_source_raises(spark, tmp_path, source):
    (tmp_path / "empty" / "below").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match=f"no .csv file in .*{source}"):
        list_files(spark, str(tmp_path / source), ".csv")
