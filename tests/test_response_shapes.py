"""Nested reports hold what the flat ones do."""

from pagepulse.plans import reports
from tests.conftest import GOLDEN_AS_OF


def test_pages_of_a_user_are_in_time_order(golden):
    row = reports.pages_by_user_nested(golden, 1).first()
    assert row.user_id == 1
    assert [page.page_title for page in row.pages] == ["P1", "P3", "P1b", "P9"]
    assert reports.pages_by_user_nested(golden, 99).first().pages == []


def test_domains_are_one_sorted_list(golden):
    assert reports.list_domains_nested(golden).first().domains == ["a", "b"]
    assert reports.list_domains_nested(golden.limit(0)).first().domains == []


def test_top_users_have_hour_labels(golden):
    nested, flat = (f(golden, GOLDEN_AS_OF).collect() for f in (reports.top_users_nested, reports.top_users))
    assert {(row.time_start, row.time_end) for row in nested} == {("06:00", "12:00")}
    assert [(row.user_id, row.page_titles) for row in nested] == [(row.user_id, row.page_titles) for row in flat]
