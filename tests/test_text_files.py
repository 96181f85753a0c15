"""Loading a folder that files keep arriving in."""

from __future__ import annotations

import os
import tempfile

from parcela.sources.text_files import load_new_files, read_loaded_files

# made-up texts: white space at the ends, no text at all, equal texts, and bytes that aren't UTF-8
FIRST = {"a.txt": "  uno\r\ndos\n\n".encode(), "b +é.txt": b"", "c.txt": "canción".encode()}
LATER = {"d.txt": "canción".encode(), "e.txt": b"\xff!"}


def _put(folder, files):
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)


def test_each_file_is_loaded_once_however_often_the_load_runs(spark):
    work = tempfile.mkdtemp(prefix="parcela-files-")
    folder, table = os.path.join(work, "in"), os.path.join(work, "table")
    os.mkdir(folder)
    metadata = spark.createDataFrame([("a.txt", 1990), ("b +é.txt", None), ("d.txt", 2001), ("z.txt", 7)], "file string, year int")

    def loaded():
        load_new_files(spark, folder, table)
        return sorted(((r.file, r.text, r.year) for r in read_loaded_files(spark, table, metadata).collect()), key=lambda r: r[0])

    _put(folder, FIRST)
    first = [("a.txt", "  uno\r\ndos\n\n", 1990), ("b +é.txt", "", None), ("c.txt", "canción", None)]
    assert loaded() == first
    _put(folder, LATER)
    os.utime(os.path.join(folder, "d.txt"), (10**9, 10**9))
    every = [*first, ("d.txt", "canción", 2001), ("e.txt", "�!", None)]
    assert loaded() == every
    assert loaded() == every


def test_a_load_that_broke_off_is_repeated_without_loss(spark):
    work = tempfile.mkdtemp(prefix="parcela-files-")
    folder, table = os.path.join(work, "in"), os.path.join(work, "table")
    os.mkdir(folder)
    _put(folder, FIRST)
    load_new_files(spark, folder, table, files_per_batch=1)
    # as if the last batch had been written but not marked as done
    commits = os.path.join(table, "manifest", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.replace(os.path.join(commits, last), os.path.join(work, "set-aside"))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.replace(checksum, os.path.join(work, "set-aside.crc"))
    load_new_files(spark, folder, table, files_per_batch=1)
    names = [r.file for r in read_loaded_files(spark, table, spark.createDataFrame([], "file string")).collect()]
    assert sorted(names) == sorted(FIRST)
