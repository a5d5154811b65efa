import pytest

from tarmac.operators import device as OD
from tarmac.plans import airports as A
from tarmac.plans import devices as PD
from tarmac.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}


AIRPORT_REPORTS = [
    lambda t: A.airport_country_join(t["countries"], t["airports"]),
    lambda t: A.runway_country_join(t["countries"], t["airports"], t["runways"]),
    lambda t: A.country_airport_name_counts(t["countries"], t["airports"]),
    lambda t: A.country_airport_extremes(t["countries"], t["airports"]),
    lambda t: A.country_airport_extremes_all(t["countries"], t["airports"]),
    lambda t: A.country_airport_name_approx_counts(t["countries"], t["airports"]),
    lambda t: A.country_runway_surfaces(t["countries"], t["airports"], t["runways"]),
    lambda t: A.country_surface_runway_counts(t["countries"], t["airports"], t["runways"]),
    lambda t: A.top_runway_ident_counts(t["runways"]),
    lambda t: A.top_runway_idents(t["runways"]),
    lambda t: A.runway_ident_approx_top(t["runways"]),
    lambda t: A.runway_rows_distinct(t["runways"]),
    lambda t: A.runway_surface_spellings(t["runways"]),
    lambda t: A.airports_orphan_countries(t["countries"], t["airports"]),
    lambda t: A.runways_orphan_airports(t["airports"], t["runways"]),
]

LOG_REPORTS = [
    OD.classify_lines,
    OD.valid_documents,
    OD.token_sets,
    OD.contacts,
    lambda lines: OD.config_histogram(OD.wiring_records(lines)),
    lambda lines: OD.config_device_counts(OD.wiring_records(lines)),
    lambda lines: PD.device_counts_estimate(OD.wiring_records(lines)),
    lambda lines: PD.histogram_lines(OD.config_histogram(OD.wiring_records(lines))),
    OD.legacy_label_histogram,
    OD.latest_configs,
    OD.daily_counts,
]


@pytest.mark.parametrize("report", AIRPORT_REPORTS)
def test_airport_reports_on_empty_tables(empty, report):
    assert report(empty).collect() == []


@pytest.mark.parametrize("report", LOG_REPORTS)
def test_log_reports_on_an_empty_log(empty, report):
    assert report(empty["device_lines"]).collect() == []
