"""A header filter and a typed JSON filter combined in one search."""

from __future__ import annotations

import os

import pytest

from logsift.plans import reports, search
from logsift.schemas import RECORD_KEY
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_combined_search_is_both_filters_at_once(spark, tables):
    folder = os.path.join(data_root(), tables)
    got = search.search_headers_json(spark, folder, condition="amount_cents > 50000")
    headers = search.filter_headers(spark, folder)
    typed = reports.filter_typed_json(spark, folder, condition="amount_cents > 50000")
    want = headers.join(typed.drop("key"), RECORD_KEY).select(*got.columns)
    assert got.count() == got.select(*RECORD_KEY).distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_combined_search_without_matching_headers_is_empty(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = search.search_headers_json(spark, folder, header_key="no-such-header")
    assert got.count() == 0
