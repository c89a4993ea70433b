import random
from collections import Counter, defaultdict

from wayfare.operators.itineraries import frequent_itineraries
from wayfare.plans.passengers import frequent_itineraries as itineraries_of
from wayfare.plans.passengers import passenger_trip_links


def expected(rows, min_share, min_passengers):
    """Tries every sequence that grows from a frequent one, on every passenger."""
    taken = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        taken[r[0]].append((r[3], r[4]))
    least = max(min_passengers, min_share * len(taken) - 1e-9)

    def follows(trips, sequence):
        rest = iter(trips)
        return all(route in rest for route in sequence)

    single = Counter((route,) for trips in taken.values() for route in set(trips))
    level = {s: n for s, n in single.items() if n >= least}
    out, routes = dict(level), [s[0] for s in level]
    while level:
        grown = {(*s, r): sum(follows(trips, (*s, r)) for trips in taken.values()) for s in level for r in routes}
        level = {s: n for s, n in grown.items() if n >= least}
        out |= level
    return {(tuple(a for a, _ in s), tuple(b for _, b in s)): n for s, n in out.items()}


def found(df):
    return {(tuple(r.dpstations), tuple(r.rcstations)): r.passengers for r in df.collect()}


def test_random_trips(spark):
    rng = random.Random(4)
    rows = sorted({(i, f"2020-01-{rng.randint(1, 28):02d}", rng.randrange(9), rng.choice("abc"), rng.choice("abc")) for i in range(60) for _ in range(rng.choice([1, 6, 12]))})
    links = spark.createDataFrame(rows, "id bigint, trip_date string, dptime int, dpstation string, rcstation string")
    for share, passengers in ((0.1, 3), (0.0, 5)):
        got = found(frequent_itineraries(links, share, passengers))
        assert got == expected(rows, share, passengers) and max(len(a) for a, _ in got) > 2
    assert found(frequent_itineraries(links.limit(0), 0.1, 1)) == {}


def test_over_the_ticket_table(spark, sf0001):
    links = [(r.id, r.trip_date, r.dptime, r.dpstation, r.rcstation) for r in passenger_trip_links(spark, sf0001).collect()]
    assert found(itineraries_of(spark, sf0001, 0.01, 6)) == expected(links, 0.01, 6)
