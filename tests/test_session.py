from pathlib import Path

from tabulae.session import RunFolders, run_folder


def test_only_older_folders_of_the_block_are_deleted(spark):
    def stored(name):
        folder = run_folder(spark, name)
        spark.range(1).write.parquet(f"{folder}/table")
        return Path(folder.removeprefix("file:"))

    before = stored("before")
    with RunFolders(spark) as folders:
        first, second = stored("first"), stored("second")
        folders.keep_newest()
        assert not first.exists() and second.exists()
        third = stored("third")
        folders.keep_newest()
    after = stored("after")
    folders.keep_newest()
    assert not second.exists() and before.exists() and third.exists() and after.exists()
