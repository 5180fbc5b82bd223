"""The command-line runner resolves plan functions by name."""

from __future__ import annotations

import pytest

from cambio.__main__ import resolve
from cambio.plans import arbitrage


def test_resolves_plan_functions():
    assert resolve("arbitrage.arbitrage_snapshot") is arbitrage.arbitrage_snapshot


def test_unknown_job_lists_the_choices():
    with pytest.raises(SystemExit) as err:
        resolve("arbitrage.nope")
    assert "arbitrage_snapshot" in str(err.value)
