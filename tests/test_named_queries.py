"""Check that every named query has a docstring and is listed in the README."""

import re
from pathlib import Path

import pytest
from shortlist.plans.catalog import get_named_queries


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, query in get_named_queries().items():
        assert query.__doc__ and f"`{name}`" in readme, name
