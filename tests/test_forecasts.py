"""Survival, close forecast and nowcast against direct computations over small made-up tables."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from casewise.operators.nowcast import volume_nowcast
from casewise.operators.survival import close_forecast, resolution_survival
from casewise.plans.layers import ModelLayers
from casewise.schema import KEYED_FIELDS
from cases import at, request, warehouse


@pytest.fixture(scope="module")
def enriched(spark):
    draw = random.Random(5)
    rows = []
    for i in range(300):
        created = draw.randrange(0, 25)
        took = draw.choice([None, 0, 1, 2, 5, 9])
        rows.append(request(f"k{i}", at(created), None if took is None else at(created + took),
                            agency=draw.choice(["PARKS", "ROADS"])))
    rows += [request("open only", at(3), agency="SLOW"), request("no close date", at(3), status="Closed"),
             request("no state", at(3), status=None)]
    return ModelLayers(warehouse(spark, *rows)).enriched


def lasting(enriched):
    found = defaultdict(list)
    for r in enriched.collect():
        if r.resolution_hours is not None:
            found[r.agency].append((math.floor(r.resolution_hours / 24), True))
        elif r.is_open:
            found[r.agency].append((math.floor(r.open_age_days), False))
    return found


def still_open(requests, day):
    share = 1.0
    for d in sorted({d for d, _ in requests if d <= day}):
        share *= 1 - sum(closed and e == d for e, closed in requests) / sum(e >= d for e, _ in requests)
    return share


def test_survival(enriched):
    expected = {(agency, day): (sum(d >= day for d, _ in own), sum(c and d == day for d, c in own),
                                sum(not c and d == day for d, c in own), pytest.approx(still_open(own, day)))
                for agency, own in lasting(enriched).items() for day in {d for d, _ in own}}
    found = {(r.agency, r.day): tuple(r)[2:] for r in resolution_survival(enriched).collect()}
    assert found == expected and len(found) > 20


def test_forecast(enriched):
    own = lasting(enriched)
    rows = close_forecast(enriched).collect()
    assert len(rows) == enriched.where("is_open").count()
    for r in rows:
        requests = own[r.agency]
        if r.age_days + 7 > max(d for d, _ in requests):
            assert r.p_close is None
        else:
            assert r.p_close == pytest.approx(1 - still_open(requests, r.age_days + 7) / still_open(requests, r.age_days))
    assert {r.p_close is None for r in rows} == {True, False}


def test_nowcast(spark):
    draw = random.Random(3)
    start = dt.date(2031, 6, 1)
    cases = [(day, max(-1, int(draw.expovariate(0.6)) - 1)) for day in range(20) for _ in range(draw.randrange(1, 30))]
    cases = [(day, delay) for day, delay in cases if day + delay <= 20] + [(20, 0)]
    rows = [request(str(i), f"{start + dt.timedelta(day)}T12:00:00.000",
                    _sys_created_at=f"{start + dt.timedelta(day + delay)}T01:00:00.000Z") for i, (day, delay) in enumerate(cases)]
    rows += [request("never published", at(1), _sys_created_at=None), request("no date", "soon")]
    latest = max(day + delay for day, delay in cases)
    count = Counter((day, max(delay, 0)) for day, delay in cases)
    days = {day for day, _ in cases}
    upto = lambda day, k: sum(count[day, j] for j in range(k + 1))
    found = {(r.created_day - start).days: r for r in volume_nowcast(warehouse(spark, *rows).select(*KEYED_FIELDS)).collect()}
    assert set(found) == days
    for day, r in found.items():
        growth = 1.0
        for k in range(latest - day + 1, latest + 1):
            aged = [d for d in days if latest - d >= k]
            before = sum(upto(d, k - 1) for d in aged)
            growth *= sum(upto(d, k) for d in aged) / before if before else 1
        assert r.n_published == sum(d == day for d, _ in cases)
        assert (r.growth, r.n_expected) == (pytest.approx(growth), pytest.approx(growth * r.n_published))
    assert max(r.growth for r in found.values()) > 1.2


def test_empty_tables(spark):
    nothing = warehouse(spark, request("a", at(1))).limit(0)
    assert close_forecast(ModelLayers(nothing).enriched).collect() == []
    assert volume_nowcast(nothing.select(*KEYED_FIELDS)).collect() == []
