import pytest
from pyarrow.fs import FileSystem

from playmart.files import Folder
from playmart.llm.renaming import replace_suffix


@pytest.fixture
def folder(spark, tmp_path):
    path = tmp_path / "100% é out"
    spark.range(0, 12, 1, 3).selectExpr("string(id)").write.option(
        "maxRecordsPerFile", 1
    ).text(str(path))
    return path


@pytest.fixture
def renamed_centrally(monkeypatch):
    names, original_rename = [], Folder.rename

    def spy_rename(folder, name, new_name):
        names.append(name)
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", spy_rename)
    return names


def assert_all_renamed(folder):
    assert sorted(int(file.read_text()) for file in folder.glob("part-*.log")) == list(
        range(12)
    )
    assert not [file for file in folder.iterdir() if ".txt" in file.name]


def test_renames_all_files_on_executors(spark, folder, renamed_centrally):
    replace_suffix(spark, str(folder), ".txt", ".log")
    assert_all_renamed(folder)
    assert renamed_centrally == []


def test_skips_files_renamed_by_another_task_attempt(spark, folder, renamed_centrally):
    renamed_stems = sorted(file.stem for file in folder.glob("part-*"))[::2]

    def get_filesystem_after_partial_rename(uri):
        fs, path = FileSystem.from_uri(uri)
        for name in (
            template.format(stem)
            for stem in renamed_stems
            for template in ("{}.txt", ".{}.txt.crc")
        ):
            try:
                fs.move(f"{path}/{name}", f"{path}/{name.replace('.txt', '.log')}")
            except FileNotFoundError:
                continue
        return fs, path

    replace_suffix(
        spark, str(folder), ".txt", ".log", get_filesystem_after_partial_rename
    )
    assert_all_renamed(folder)
    assert renamed_centrally == []


def test_falls_back_to_driver_for_filesystem_unsupported_by_arrow(
    spark, folder, renamed_centrally
):
    replace_suffix(
        spark,
        str(folder),
        ".txt",
        ".log",
        lambda _: FileSystem.from_uri("unknown://host/out"),
    )
    assert_all_renamed(folder)
    assert len(renamed_centrally) == 12
