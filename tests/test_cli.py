"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from matinee.cli import main
from matinee.jobs import JOBS


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


@pytest.mark.parametrize(
    "arguments", [[], ["run", "no_such_job"], ["--conf", "no_value", "jobs"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
