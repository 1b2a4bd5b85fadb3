"""Graph, sketch and model operators against brute-force answers on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelake.operators.entities import resolve_client_entities
from tidelake.operators.models import client_segments, volume_price_regression
from tidelake.operators.quality import heavy_entities
from tidelake.operators.sketches import approx_distinct_buyers, approx_price_quantiles


def brute_force_entities(rows):
    """Union-find over (document, name) nodes sharing a document or a name."""
    nodes = set()
    for ident, name in rows:
        doc = "".join(ch for ch in (ident or "") if ch in "0123456789") or None
        nm = (name or "").strip().lower() or None
        if doc is None and nm is None:
            continue
        nodes.add((doc, nm))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n in nodes:
        for key in (("d", n[0]) if n[0] else None, ("n", n[1]) if n[1] else None):
            if key:
                if key in by_key:
                    parent[find(n)] = find(by_key[key])
                else:
                    by_key[key] = n
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        docs = sorted(m[0] for m in members if m[0])
        label = docs[0] if docs else "~" + sorted(m[1] for m in members)[0]
        for m in members:
            out[m] = label
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    rows = []
    # A long chain: doc i shares a name with doc i+1, however long it gets.
    for i in range(40):
        rows.append((f"9-{i:03d}", f"name {i}"))
        rows.append((f"9-{i:03d}", f"name {i + 1}"))
    for _ in range(150):
        rows.append((rng.choice([None, "", "x.y", f"{rng.randint(0, 60)}-1"]),
                     rng.choice([None, "  ", f" Nombre {rng.randint(0, 40)} ", f"NOMBRE {rng.randint(0, 40)}"])))
    df = spark.createDataFrame([(r[0], r[1], "2024-01-01") for r in rows],
                               "identificacion string, nombre string, load_date string")
    got = {(r["document"], r["name"]): r["entity"] for r in resolve_client_entities(df).collect()}
    assert got == brute_force_entities(rows)


def _prices(spark, n_groups=3, n=4000):
    rng = random.Random(7)
    rows = []
    for g in range(n_groups):
        for _ in range(n):
            rows.append(("venta", f"cliente {rng.randint(0, 900 * (g + 1))}", float(rng.randint(1, 500)),
                         float(round(rng.lognormvariate(6, 0.5), 2)), f"e{g}", f"2024-01-0{1 + g}"))
    rows.append(("compra", "solo", 1.0, 3.0, None, "2024-01-01"))
    return spark.createDataFrame(rows, "tipo_transaccion string, nombre_entidad string, cantidad_comprada float, "
                                       "precio float, tipo_energia string, load_date string")


def test_price_quantiles_are_within_the_rank_error(spark):
    df = _prices(spark)
    exact = {}
    for r in df.collect():
        exact.setdefault((r["tipo_transaccion"], r["tipo_energia"]), []).append(r["precio"])
    for r in approx_price_quantiles(df).collect():
        values = sorted(exact[(r["tipo_transaccion"], r["tipo_energia"])])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_distinct_buyers_within_five_percent(spark):
    df = _prices(spark)
    exact = {}
    for r in df.where("tipo_transaccion = 'venta'").collect():
        exact.setdefault((r["load_date"], r["tipo_energia"]), set()).add(r["nombre_entidad"])
    for r in approx_distinct_buyers(df).collect():
        truth = len(exact[(r["load_date"], r["tipo_energia"])])
        assert abs(r["buyers"] - truth) <= 0.05 * truth


def test_heavy_entities_are_exact(spark):
    rows = [("a",)] * 50 + [("b",)] * 9 + [(None,)] * 41 + [(f"u{i}",) for i in range(900)]
    df = spark.createDataFrame(rows, "nombre_entidad string")
    got = {r["nombre_entidad"]: r["share"] for r in heavy_entities(df).collect()}
    assert set(got) == {"a"} and got["a"] == pytest.approx(50 / 1000)


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(1, 1000, 300)
    y = 900 - 0.2 * x + rng.normal(0, 5, 300)
    rows = [("venta", float(a), float(b), "solar") for a, b in zip(x, y)]
    rows += [("compra", 5.0, 1.0, "solar"), ("compra", 5.0, 3.0, "solar"), ("compra", 0.0, 9.0, "eolica")]
    df = spark.createDataFrame(rows, "tipo_transaccion string, cantidad_comprada float, precio float, tipo_energia string")
    got = {(r["tipo_transaccion"], r["tipo_energia"]): r for r in volume_price_regression(df).collect()}
    xs = np.array([float(np.float32(v)) for v in x])
    ys = np.array([float(np.float32(v)) for v in y])
    slope, intercept = np.polyfit(xs, ys, 1)
    r = got[("venta", "solar")]
    assert r["n"] == 300 and r["slope"] == pytest.approx(slope, rel=1e-6)
    assert r["intercept"] == pytest.approx(intercept, rel=1e-6)
    assert r["r2"] == pytest.approx(np.corrcoef(xs, ys)[0, 1] ** 2, rel=1e-6)
    flat = got[("compra", "solar")]
    assert flat["slope"] is None and flat["intercept"] == pytest.approx(2.0) and flat["r2"] is None
    assert ("compra", "eolica") not in got


def test_client_segments_recover_separated_groups(spark):
    # Made-up buyers in three clearly different behaviours: small households on
    # solar, mid-size firms on wind, industrial buyers on hydro.
    rng = random.Random(11)
    profiles = {"hogar": (50, 900.0, "solar", 3), "pyme": (5_000, 600.0, "eólica", 12),
                "industria": (500_000, 300.0, "hidroeléctrica", 40)}
    rows, truth = [], {}
    for kind, (kwh, price, energy, sales) in profiles.items():
        for i in range(30):
            name = f"{kind} {i}"
            truth[name] = kind
            for d in range(sales):
                rows.append(("venta", name, str(kwh * rng.uniform(0.9, 1.1)), str(price * rng.uniform(0.95, 1.05)),
                             energy, f"2024-01-{1 + d % 28:02d}"))
    tx = spark.createDataFrame(rows, "tipo_transaccion string, nombre_entidad string, cantidad_comprada string, "
                                     "precio string, tipo_energia string, load_date string")
    from tidelake.functions.rules import standardize
    seg = {r["nombre_entidad"]: r["segment"] for r in client_segments(standardize(tx), k=3).collect()}
    assert set(seg) == set(truth)
    for kind in profiles:
        assert len({seg[n] for n, k in truth.items() if k == kind}) == 1
    assert len(set(seg.values())) == 3


def test_sketch_edges_all_null_names_and_null_groups(spark):
    rows = [("venta", None, "solar", "2024-01-01")] * 3 + [("venta", "a", None, "2024-01-01"),
                                                          ("compra", "b", None, "2024-01-01")]
    df = spark.createDataFrame(rows, "tipo_transaccion string, nombre_entidad string, tipo_energia string, "
                                     "load_date string")
    got = {(r["load_date"], r["tipo_energia"]): (r["sales"], r["buyers"]) for r in approx_distinct_buyers(df).collect()}
    assert got == {("2024-01-01", "solar"): (3, 0), ("2024-01-01", None): (1, 1)}
    heavy = {r["nombre_entidad"] for r in heavy_entities(df).collect()}
    assert heavy == {"a", "b"}
