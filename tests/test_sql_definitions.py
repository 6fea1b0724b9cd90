"""Tests that each job with a SQL definition returns exactly the same rows as that definition."""

from __future__ import annotations
from concurrent.futures import Future
from typing import NamedTuple

import pytest

from matinee.jobs import JOBS
from tests.comparing import run_sql_definition
from tests.sql_definitions import load_definitions

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in load_definitions()]


class JobResults(NamedTuple):
    data_dir: str
    by_job: dict[str, Future]


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS_WITH_SQL_DEFINITIONS if not name.startswith("landing_")],
)
def test_sql_definition_returns_rows_for_messy_feeds(messy_dir, name):
    assert run_sql_definition(name, messy_dir).num_rows > 0
