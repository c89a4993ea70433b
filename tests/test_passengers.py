import pytest

from tests.oracle import assert_same
from wayfare.plans import passengers

CASES = [
    ("first_record_passengers", passengers.FIRST_RECORD_PASSENGERS_SQL),
    ("passengers_by_age_group", passengers.PASSENGERS_BY_AGE_GROUP_SQL),
    ("passengers_by_sex", passengers.PASSENGERS_BY_SEX_SQL),
    ("passenger_travel_days", passengers.PASSENGER_TRAVEL_DAYS_SQL),
    ("passenger_travel_frequency", passengers.PASSENGER_TRAVEL_FREQUENCY_SQL),
    ("weekend_share", passengers.WEEKEND_SHARE_SQL),
    ("active_months", passengers.ACTIVE_MONTHS_SQL),
    ("passenger_features", passengers.PASSENGER_FEATURES_SQL),
    ("passenger_trip_links", passengers.PASSENGER_TRIP_LINKS_SQL),
    ("roster_reconciliation", passengers.ROSTER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_passenger_query_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(passengers, name)(spark, data_dir), data_dir, sql)
