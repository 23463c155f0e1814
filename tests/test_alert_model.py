"""Alerts on random hits against the plain buffer of :mod:`tests.models`."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from eddy.operators import alerts
from eddy.operators.alerts import threshold_alerts
from tests.models import alerts_model


@pytest.mark.parametrize(("n", "keys", "span"), [(3, ["sensor_key"], 1_000), (3, [], 3), (4, ["sensor_key"], 2), (1, [], 5)])
def test_expiring_alerts_equal_a_plain_buffer(spark, monkeypatch, n, keys, span):
    monkeypatch.setattr(alerts, "_SPAN", span)
    rng = np.random.default_rng(n)
    gaps = rng.choice([0, 40_000, 300_000, 499_999, 500_000, 2_500_000], 1_500, p=[0.1, 0.3, 0.3, 0.1, 0.1, 0.1])
    rows = pd.DataFrame({"reading_id": rng.permutation(1_500), "sensor_key": rng.choice(["a", "b", "A"], 1_500, p=[0.8, 0.1, 0.1]),
                         "reading": rng.choice([99, 100, 300], 1_500), "arrived_at": pd.Timestamp("2026-05-04", tz="UTC") + pd.to_timedelta(np.cumsum(gaps), unit="us")})
    rows["arrived_at"] = rows["arrived_at"].astype("datetime64[ns, UTC]")
    got = threshold_alerts(spark.createDataFrame(rows), keys=keys, value="reading", time="arrived_at", tiebreak="reading_id", n=n, ttl="1 second", bucket="2 seconds")
    got = sorted(((r.sensor_key if keys else "all"), r.alert_no, [m.reading_id for m in r.members]) for r in got.collect())
    model = alerts_model(rows, lambda r: r.sensor_key if keys else "all", "reading", "arrived_at", "reading_id", 100, True, n, 1_000_000)
    assert got == sorted((k, no, ids) for k, no, ids, _ in model) and len(got) > 50
