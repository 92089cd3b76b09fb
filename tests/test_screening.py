"""Feature screening against pandas, which judges the same matrix on one machine."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ledgerline.features.screening import screen_features
from ledgerline.plans import matrices


def plain_verdicts(table: pd.DataFrame):
    kept, found = [], []
    alike = table.corr(min_periods=2).abs() >= 0.95
    for name in sorted(table.columns, key=lambda c: (len(c), c)):
        share = float(table[name].isna().mean())
        if share >= 0.95:
            found.append((name, share, "nulls", None))
        elif table[name].nunique() <= 1:
            found.append((name, share, "constant", None))
        elif twins := [k for k in kept if alike.loc[name, k]]:
            found.append((name, share, "correlated", twins[0]))
        else:
            kept.append(name)
            found.append((name, share, None, None))
    return found


def test_equals_pandas(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(1e6, 1, 500), rng.normal(size=500)
    table = pd.DataFrame({"b": b, "aa": a, "a.b": a * -3 + rng.normal(0, 0.1, 500), "same": 4.0, "rare": np.nan, "gap": b, "x(a.b)": b})
    table.loc[:20, "rare"] = b[:21]
    table.loc[:300, "gap"] = np.nan
    table["meets once"] = np.where(np.arange(500) < 301, a, np.nan)
    table["level"] = np.where(np.arange(500) < 300, 7.0, b)
    frame = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in table.to_numpy()], list(table.columns))
    found = [(v.feature, v.null_share, v.reason, v.twin) for v in screen_features(frame.repartition(4), [])]
    expected = plain_verdicts(table)
    assert [(f, r, t) for f, _, r, t in found] == [(f, r, t) for f, _, r, t in expected]
    assert np.allclose([s for _, s, _, _ in found], [s for _, s, _, _ in expected])
    assert {r for _, _, r, _ in found} == {None, "nulls", "constant", "correlated"}


def test_empty_matrix(spark):
    frame = spark.createDataFrame([], "id long, a double, b double")
    assert [(v.feature, v.null_share) for v in screen_features(frame, ["id"])] == [("a", None), ("b", None)]


def test_screened_matrix_of_all_customers(spark, data_dir, scratch):
    rows = matrices.feature_screening(spark, f"{data_dir}/odd", f"{scratch}/matrix").collect()
    written = spark.read.parquet(f"{scratch}/matrix")
    assert len(rows) == 42
    assert {c for c in written.columns if c != "customer_ID" and not c.startswith("MODE(")} == {r.feature for r in rows if r.kept}
    assert all((r.reason is None) == r.kept and (r.twin is None) == (r.reason != "correlated") for r in rows)
