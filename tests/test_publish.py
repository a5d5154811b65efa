import os

import pytest

from tarmac.plans import airports as A
from tarmac.plans import devices as D
from tarmac.plans import publish as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def trimmed(rows):
    return [tuple(None if v is None or str(v).strip() == "" else str(v).strip() for v in r) for r in rows]


def test_histogram_text_sink_equals_numbered_lines(spark, folder):
    got = [tuple(r) for r in P.histogram_text_sink_query(spark, folder).collect()]
    assert got == [tuple(r) for r in D.device_histogram_lines_query(spark, folder).collect()]


def test_report_csv_sink_equals_surfaces_as_text(spark, folder):
    got = [tuple(r) for r in P.report_csv_sink_query(spark, folder).collect()]
    assert got == trimmed(A.country_runway_surfaces_query(spark, folder).collect())


def test_report_sql_to_csv_equals_top_counts(spark, folder):
    got = [(ident, str(cnt)) for ident, cnt in P.report_sql_to_csv_query(spark, folder).collect()]
    assert got == trimmed(A.top_runway_ident_counts_query(spark, folder).collect())
