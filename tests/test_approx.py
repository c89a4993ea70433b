from wayfare.plans import reports


def test_distinct_estimates_within_stated_error(spark, sf001):
    exact = {r["province"]: r["passengers"] for r in reports.passengers_by_province(spark, sf001).collect()}
    exact[None] = reports.distinct_passenger_count(spark, sf001).first()["passengers"]
    est = {r["province"]: r["passengers"] for r in reports.approx_distinct_passengers(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        bound = 1 if n < 100 else 0.02 * n
        assert abs(est[k] - n) <= bound, (k, est[k], n)


def test_age_quartiles_within_rank_error(spark, sf001):
    trips = reports.clean_trips(spark, sf001)
    ages = sorted(r[0] for r in trips.filter("age BETWEEN 1 AND 100").select("age").collect())
    n = len(ages)
    for r in reports.approx_age_quantiles(spark, sf001).collect():
        lo = sum(1 for a in ages if a < r["age"])
        hi = sum(1 for a in ages if a <= r["age"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["q"], r["age"])
