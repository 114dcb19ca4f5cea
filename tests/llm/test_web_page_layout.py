"""Tables and broken markup of web pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from fleetpulse.llm.html_text import visible_text

BROKEN = {
    "unclosed tags": "<a " * 300_000,
    "stray end tags": "</b>" * 250_000,
    "stray end tags in a cell": "<b><table><tr><td>" + "<i>" * 90_000 + "</b>" * 90_000,
    "quotes that never close": '<a "' * 250_000 + ">",
    "deep blocks": "<p><button>" + "<div>x" * 150_000,
    "wide spans": "<table><tr>" + "<td colspan=1000 rowspan=1000>" * 1000 + "<tr><td>x" * 90_000,
}


@pytest.mark.parametrize("name", BROKEN)
def test_a_megabyte_of_broken_markup_takes_seconds(name):
    start = time.process_time()
    visible_text(BROKEN[name])
    assert time.process_time() - start < 30


def test_spans_keep_cells_in_their_columns():
    page = "<table><tr><th>Name<th colspan=2>Both<tr><td rowspan='2'>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>"
    assert visible_text(page).split("\n") == ["Name  Both", "a     b  c", "      d  e", "f     g  h"]


def test_a_long_cell_does_not_widen_its_column():
    page = "<table>" + "<tr><td>a<td>b" * 2000 + "<tr><td>" + "long " * 2000 + "<td>end</table>"
    lines = visible_text(page).split("\n")
    assert lines[0] == "a  b" and lines[-1].endswith("long  end")
    assert sum(map(len, lines)) < len(page)


def test_an_unclosed_quote_costs_no_text():
    assert visible_text('x <a href="y>never closed <b>bold</b> text') == "x never closed bold text"
