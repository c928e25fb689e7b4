"""Zip archive jobs against Python's zipfile over the same bytes."""

from __future__ import annotations

import io
import zipfile

import pytest

from gamefold.plans import archives
from gamefold.sources.archives import member_lines
from tests import brute


def lines_of(content):
    pieces = content.decode("utf-8", errors="replace").split("\n")
    return [p.removesuffix("\r") for p in (pieces[:-1] if pieces[-1] == "" else pieces)]


def _open(content):
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        z.infolist()
        return z
    except Exception:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inventory(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = []
    for r in brute.table(folder, "dataset_archives"):
        z = _open(r["content"])
        if z is None:
            want.append((r["archive_name"], False, None, None, None))
            continue
        files = [i for i in z.infolist() if not i.filename.endswith("/")]
        csvs = [i for i in files if i.filename.lower().endswith(".csv")]
        want.append((r["archive_name"], True, len(files), len(csvs), sum(i.file_size for i in csvs)))
    got = [tuple(r) for r in archives.archive_member_inventory(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert any(not w[1] for w in want) and any(w[1] and w[2] == 0 for w in want)


def test_landed_lines_and_activity(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want_lines, want_activity = [], []
    for r in brute.table(folder, "dataset_archives"):
        z = _open(r["content"])
        if z is None:
            continue
        for info in z.infolist():
            if info.filename.endswith("/") or not info.filename.lower().endswith(".csv"):
                continue
            for i, line in enumerate(lines_of(z.read(info)), start=1):
                want_lines.append((r["archive_name"], info.filename, i, line))
                base = info.filename.lower().rsplit("/", 1)[-1]
                clean = brute.clean(line)
                if base.startswith("activity") and clean != "":
                    want_activity.append(
                        (r["archive_name"], info.filename, i)
                        + brute.bind(brute.split(clean), ["int", "str", "str", "double", "int"])
                    )
    got_lines = [tuple(r) for r in archives.land_archived_datasets(spark, folder).collect()]
    assert sorted(got_lines) == sorted(want_lines)
    got_act = [tuple(r) for r in archives.load_archived_activity(spark, folder).collect()]
    assert [brute.key(r) for r in sorted(got_act, key=brute.key)] == [
        brute.key(r) for r in sorted(want_activity, key=brute.key)
    ]


def test_member_lines_rules():
    for content in (b"a\r\nb\n\nc", b"a\n", b"", b"x\r\r\n", b"\xe2\x82\nb\xff", "\u2028 \u00e9\x0b\n".encode() * 3):
        assert list(member_lines(io.BytesIO(content))) == lines_of(content)


def test_unreadable_archives_are_listed_from_the_same_pass(spark, data_root):
    folder = f"{data_root}/sf0.01"
    archives.land_archived_datasets(spark, folder)
    want = sorted(r["archive_name"] for r in brute.table(folder, "dataset_archives") if _open(r["content"]) is None)
    assert sorted(r[0] for r in archives.unreadable_names(spark, folder).collect()) == want
    assert want
