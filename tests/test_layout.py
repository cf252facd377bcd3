"""The library and its tests stand alone: they import neither the entry
points module nor the timing and check helpers kept beside them."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)


def test_library_and_tests_do_not_import_entry_points():
    offenders = [
        str(path.relative_to(ROOT))
        for folder in ("statevec", "tests")
        for path in (ROOT / folder).rglob("*.py")
        if FORBIDDEN.search(path.read_text())
    ]
    assert offenders == []
