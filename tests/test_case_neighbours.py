"""Copies of neighbouring cases' fields, and approximate overrun quantiles, against plain Python."""

from collections import defaultdict

import pytest

from orchard.plans import schedule
from orchard.sources.tables import read_table


@pytest.fixture(scope="module")
def cases(spark, sf0001):
    accepted, _ = schedule.clean_cases(read_table(spark, sf0001, "surgical_cases"))
    return schedule.enrich_cases(accepted)


def test_every_copied_field_is_the_neighbours(cases):
    rows = schedule.add_neighbours(cases).collect()
    place = {(r.or_suite, r.encounter_date, r.surgery_order_by_day): r for r in rows}
    assert len(place) == len(rows) > 0
    copied = schedule.NEIGHBOUR_COLUMNS
    for row in rows:
        for side, step, columns in (("prior", -1, copied), ("next", 1, copied + schedule.NEXT_ONLY_COLUMNS)):
            other = place.get((row.or_suite, row.encounter_date, row.surgery_order_by_day + step))
            for column in columns:
                missing = 0 if column in ("started_late", "ended_late") else None
                assert row[f"{side}_{column}"] == (other[column] if other else missing), (side, column)


def test_approximate_quantiles_are_within_one_percent_of_the_rank(cases):
    overruns = defaultdict(list)
    for service, minutes in cases.select("service", "minutes_over_schedule").collect():
        overruns[service] += [minutes] if minutes is not None else []
    for row in schedule.overrun_quantiles_approx(cases).collect():
        values = overruns[row.service]
        assert row.n == len(values)
        for share, found in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)) if values else ():
            below, up_to = (sum(f) for f in ((v < found for v in values), (v <= found for v in values)))
            assert below <= (share + 0.01) * row.n and up_to >= (share - 0.01) * row.n
