"""Water use over time: reference SQL on the samples, plain Python on small cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from aqualake.jobs import usage as jobs
from aqualake.plans import usage
from aqualake.schemas import FAULTS, NEIGHBORHOODS
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "daily_water_demand": (jobs.daily_water_demand, jobs.DAILY_WATER_DEMAND_SQL),
    "leak_suspects": (jobs.leak_suspects, jobs.LEAK_SUSPECTS_SQL),
    "fault_impact_by_neighborhood": (jobs.fault_impact_by_neighborhood, jobs.FAULT_IMPACT_BY_NEIGHBORHOOD_SQL),
    "interruption_hours_per_subscriber": (jobs.interruption_hours_per_subscriber, jobs.INTERRUPTION_HOURS_PER_SUBSCRIBER_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    found = job(spark, data_dir(folder)).collect()
    assert found
    assert_same_rows(found, duck(data_dir(folder), sql), rel=1e-6)


def test_demand_adds_up_to_all_consumption(spark, sf0001):
    total = float(duck(sf0001, jobs.FACT_CTE + "SELECT sum(consumption) FROM fact")[0][0])
    assert jobs.daily_water_demand(spark, sf0001).groupBy().sum("demand").first()[0] == pytest.approx(total, rel=1e-12)


def suspects_by_hand(rounds: list[int]) -> tuple[int, int] | None:
    """Places of the first and last start of a suspicion, with the whole history sorted at every round."""
    starts = []
    for at in range(12, len(rounds) - 2):
        earlier = sorted(rounds[:at])
        p99 = next(v for v in earlier if sum(e <= v for e in earlier) * 100 >= 99 * at)
        if min(rounds[at:at + 3]) > p99:
            starts.append(at)
    return (starts[0], starts[-1]) if starts else None


def test_leaks_over_long_histories(spark):
    """Histories of up to 450 rounds, in which up to five volumes lie above the percentile."""
    rng = random.Random(4)
    first, rows, wanted = dt.date(2020, 1, 1), [], set()
    for meter in range(60):
        level, volumes = 10, []
        for _ in range(rng.choice([10, 14, 15, 16, 99, 104, 230, 450])):
            level += rng.random() < 0.02
            volumes.append(rng.choice([level, level, level * 3]) if rng.random() < 0.9 else rng.randint(0, 40))
        rows += [(1, meter, first + dt.timedelta(at), Decimal(v)) for at, v in enumerate(volumes)]
        if found := suspects_by_hand(volumes):
            wanted.add((1, meter, *(first + dt.timedelta(at) for at in found)))
    facts = spark.createDataFrame(rows, "subscriber_id long, meter_id long, read_on date, consumption decimal(10,2)")
    assert wanted and {tuple(row) for row in usage.leak_suspects(facts).collect()} == wanted


def test_interruptions_overlap_and_cross_months(spark):
    """Made-up faults: two that overlap, one within another, one over New Year, and ones that don't count."""
    day = dt.datetime
    spans = [(1, day(2024, 3, 1, 10), day(2024, 3, 1, 14)), (1, day(2024, 3, 1, 12), day(2024, 3, 1, 16)),
             (1, day(2024, 3, 1, 13), day(2024, 3, 1, 13, 30)), (2, day(2023, 12, 31, 20), day(2024, 1, 1, 6)),
             (2, day(2024, 1, 1), day(2024, 1, 1)), (2, day(2024, 2, 2), None), (9, day(2024, 2, 2), day(2024, 2, 3)),
             (3, day(2024, 5, 31, 23), day(2024, 6, 1)), (4, day(2024, 5, 1), day(2024, 5, 2))]
    faults = spark.createDataFrame([(at, nb, None, start, end, None, None) for at, (nb, start, end) in enumerate(spans)], FAULTS)
    places = spark.createDataFrame([(1, "a", "North"), (2, "b", "North"), (3, "c", "South"), (4, "d", "Empty"), (5, "e", "South")],
                                   NEIGHBORHOODS)
    members = spark.createDataFrame([(at, nb) for at, nb in enumerate([1, 1, 1, 2, 5, 5])], "subscriber_id long, neighborhood_id long")
    found = {(row.district, row.year_month): tuple(row)[2:] for row in usage.interruption_hours(faults, places, members).collect()}
    assert found == {("North", "2024-03"): (18.0, 4, 4.5), ("North", "2023-12"): (4.0, 4, 1.0),
                     ("North", "2024-01"): (6.0, 4, 1.5), ("South", "2024-05"): (0.0, 2, 0.0)}


def test_demand_of_small_cases(spark):
    day = dt.date(2024, 1, 1)
    at = [day + dt.timedelta(n) for n in range(100)]
    readings = [(1, 7, at[40], None, Decimal("30")), (2, 7, at[50], None, None), (3, 7, at[54], None, Decimal("8")),
                (4, 7, at[54], None, Decimal("-4")), (3, 7, at[54], None, Decimal("8")), (5, 8, at[52], None, Decimal("0")),
                (6, 9, at[60], None, Decimal("5"))]
    df = spark.createDataFrame(readings, "reading_id long, meter_id long, read_on date, register_value decimal(10,2), "
                                         "consumption decimal(10,2)")
    owners = spark.createDataFrame([(7, 70), (8, 80)], "meter_id long, neighborhood_id long")
    found = defaultdict(dict)
    for row in usage.daily_demand(df, owners).collect():
        found[row.neighborhood_id][row.day] = row.demand
    assert found == {70: {**{d: 1.0 for d in at[11:41]}, **{d: 1.0 for d in at[51:55]}}, 80: {d: 0.0 for d in at[23:53]}}
