"""Erasing subscribers from an archive: which lines go, and what stays as it was."""

from __future__ import annotations

import gzip
import os

import pytest

from logflow.plans.erasure import erase_subscribers, mentions
from tests.conftest import data_files, write_lines

# Made-up lines and numbers.
FILES = {
    "2016/03/05/access/a/access.log-1": ["x 5500 y", "", "keep é", "keep é", "15500999"],
    "2016/03/05/access/a/access.log-2.gz": ["first", "+44 (0)", "last 550"],
    "2016/03/05/access/b c+d/error.log-1": ["5500", "a5500"],
    "2016/03/06/access/b/access.log": [],
}


def contents(root: str) -> dict[str, bytes]:
    return {
        os.path.relpath(path, root): (gzip.open if path.endswith(".gz") else open)(path, "rb").read() for path in data_files(root)
    }


@pytest.fixture
def archive(workdir) -> str:
    root = f"{workdir}/archive"
    for path, lines in FILES.items():
        write_lines(f"{root}/{path}", lines, path.endswith(".gz"))
    return root


def test_lines_that_mention_a_number_go(spark, archive, workdir):
    before = contents(archive)
    report = erase_subscribers(spark, archive, f"{workdir}/copy", ["5500", "+44 (0)", "absent"])
    listed = {name: [x for x in lines if "5500" not in x and "+44 (0)" not in x] for name, lines in FILES.items()}
    assert contents(f"{workdir}/copy") == {name: "".join(x + "\n" for x in lines).encode() for name, lines in listed.items()}
    assert {r.path: (r.kept, r.removed) for r in report.collect()} == {
        name: (len(lines), len(FILES[name]) - len(lines)) for name, lines in listed.items()
    }
    assert contents(archive) == before
    again = erase_subscribers(spark, f"{workdir}/copy", f"{workdir}/again", ["5500", "+44 (0)"])
    assert again.where("removed > 0").count() == 0
    assert contents(f"{workdir}/again") == contents(f"{workdir}/copy")


def test_each_file_is_copied_once_and_by_many_tasks(spark, workdir):
    for i in range(64):
        write_lines(f"{workdir}/archive/2016/03/05/access/a/access.log-{i}", ["keep", "5500"] if i else [])
    report = erase_subscribers(spark, f"{workdir}/archive", f"{workdir}/copy", ["5500"])
    assert sorted((r.kept, r.removed) for r in report.collect()) == [(0, 0)] + [(1, 1)] * 63
    assert len(data_files(report.inputFiles()[0].removeprefix("file://").rpartition("/")[0])) > 1


def test_few_and_many_numbers_match_the_same():
    # Made-up numbers.
    few, many = ["5500", "+44 (0)"], ["5500", "+44 (0)", *(f"99{i:04}" for i in range(50))]
    for line in (b"x15500999", b"a +44 (0)1", b"550 0", b"+44 0", b""):
        assert mentions(few)(line) == mentions(many)(line) == (b"5500" in line or b"+44 (0)" in line)


def test_an_empty_list_keeps_every_byte(spark, workdir):
    os.makedirs(f"{workdir}/archive")
    odd = b"no line feed at the end \xff\r\n\n" + b"long " * 2_000_000
    with open(f"{workdir}/archive/access.log", "wb") as f:
        f.write(odd)
    erase_subscribers(spark, f"file:{workdir}/archive/", f"{workdir}/copy", [])
    assert contents(f"{workdir}/copy") == {"access.log": odd}


def test_a_copy_inside_the_archive_is_refused(spark, archive):
    with pytest.raises(ValueError):
        erase_subscribers(spark, archive, f"{archive}/clean", ["1"])
    with pytest.raises(ValueError):
        mentions([""])
