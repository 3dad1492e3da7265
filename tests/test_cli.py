"""Tests that the CLI exposes every job and every job argument."""

import inspect

import pytest

from queuelens.cli import OPTIONS, parse_arguments, run
from queuelens.jobs import JOBS
from tests.support import at


def test_every_keyword_argument_has_an_option():
    param_names = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert param_names - {"spark", "source", "output", "deliver"} == set(OPTIONS)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
