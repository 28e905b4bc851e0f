"""The library stands alone: no imports of the entry module or check scripts, no fixed data folders."""

from __future__ import annotations

import pathlib

import aqualake
from aqualake import cli

LIB = pathlib.Path(aqualake.__file__).parent


def _sources():
    return [(p, p.read_text()) for p in LIB.rglob("*.py")]


def test_library_names_no_data_folder():
    for path, text in _sources():
        assert "/root/" not in text and "/srv/" not in text, path


def test_command_line_lists_every_job(capsys):
    names = cli.jobs()
    assert {"consumption_by_neighborhood", "build_warehouse", "detect_anomalies", "running_register"} <= set(names)
    assert cli.main(["--list"]) == 0
    assert "fact_consumption" in capsys.readouterr().out
