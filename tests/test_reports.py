import pytest

from tests.oracle import assert_same
from wayfare.plans import reports

CASES = [
    ("clean_trips", reports.CLEAN_TRIPS_RESULT_SQL),
    ("source_row_counts", reports.SOURCE_ROW_COUNTS_SQL),
    ("quarantined_tickets", reports.QUARANTINED_TICKETS_SQL),
    ("ticket_file_intake_report", reports.TICKET_FILE_INTAKE_REPORT_SQL),
    ("null_profile", reports.NULL_PROFILE_SQL),
    ("station_name_validity", reports.STATION_NAME_VALIDITY_SQL),
    ("route_counts", reports.ROUTE_COUNTS_SQL),
    ("busy_routes", reports.BUSY_ROUTES_SQL),
    ("top_routes", reports.TOP_ROUTES_SQL),
    ("station_traffic", reports.STATION_TRAFFIC_SQL),
    ("top_stations", reports.TOP_STATIONS_SQL),
    ("station_route_profile", reports.STATION_ROUTE_PROFILE_SQL),
    ("province_trips", reports.PROVINCE_TRIPS_SQL),
    ("outbound_trips", reports.OUTBOUND_TRIPS_SQL),
    ("inbound_trips", reports.INBOUND_TRIPS_SQL),
    ("unlisted_stations", reports.UNLISTED_STATIONS_SQL),
    ("trips_by_sex_province", reports.TRIPS_BY_SEX_PROVINCE_SQL),
    ("province_flows", reports.PROVINCE_FLOWS_SQL),
    ("age_summary", reports.AGE_SUMMARY_SQL),
    ("age_outlier_count", reports.AGE_OUTLIER_COUNT_SQL),
    ("distinct_passenger_count", reports.DISTINCT_PASSENGER_COUNT_SQL),
    ("passenger_variants", reports.PASSENGER_VARIANTS_SQL),
    ("trips_by_month", reports.TRIPS_BY_MONTH_SQL),
    ("trips_by_weekday", reports.TRIPS_BY_WEEKDAY_SQL),
    ("trips_by_hour", reports.TRIPS_BY_HOUR_SQL),
    ("passengers_by_province", reports.PASSENGERS_BY_PROVINCE_SQL),
    ("station_hourly_load", reports.STATION_HOURLY_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(reports, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name,sql", [("busy_routes", reports.BUSY_ROUTES_SQL), ("station_route_profile", reports.STATION_ROUTE_PROFILE_SQL)])
def test_busy_route_reports_at_a_threshold_that_routes_reach(spark, sf001, name, sql):
    found = getattr(reports, name)(spark, sf001, more_than=20)
    assert found.limit(1).count() == 1
    assert_same(found, sf001, sql.replace("> 2000", "> 20"))
