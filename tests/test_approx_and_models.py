"""Approximate queries within their error bounds; forecast and anomaly scores against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicdata.plans import cinema, tax


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_distinct_companies_within_5_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    est = spark.read.parquet(f"{root}/pgdas_estabelecimento.parquet")
    exact = {(r[0], r[1]): r[2] for r in est.groupBy("Cod_TOM", "PA").agg(F.count_distinct("CNPJ")).collect()}
    got = {(r[0], r[1]): r[2] for r in tax.approx_distinct_companies_by_period(est).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_distinct_rooms_within_5_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{root}/bilheteria.parquet")
    exact = {r[0]: r[1] for r in raw.filter("REGISTRO_SALA IS NOT NULL").groupBy("CPB_ROE")
             .agg(F.count_distinct("REGISTRO_SALA")).collect()}
    got = {r[0]: r[1] for r in cinema.approx_distinct_rooms_by_film(raw).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_quantiles_within_rank_band(spark, request, folder):
    root = request.getfixturevalue(folder)
    box = cinema.box_office(spark.read.parquet(f"{root}/bilheteria.parquet"))
    values = {}
    for r in box.filter("uf_sala_complexo IS NOT NULL").select("uf_sala_complexo", "publico").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r[0]: r for r in cinema.approx_audience_quantiles_by_state(box).collect()}
    assert got.keys() == values.keys()
    for uf, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[uf][col]]
            assert any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks), (uf, col)


def test_forecast_matches_per_film_least_squares(spark, small):
    box = cinema.box_office(spark.read.parquet(f"{small}/bilheteria.parquet"))
    daily = cinema.film_daily_audience(box).toPandas()
    fc = cinema.film_audience_forecast(box, horizon=3).toPandas()
    assert len(fc) == 3 * daily["cpb_roe"].nunique()
    for film, g in daily.groupby("cpb_roe"):
        t = np.array([(d - g["dia"].min()).days for d in g["dia"]], dtype=float)
        y = np.log1p(g["publico"].to_numpy(dtype=float))
        row = fc[fc["cpb_roe"] == film].iloc[0]
        if len(g) >= 3 and np.ptp(t) > 0:
            b, a = np.polyfit(t, y, 1)
            assert math.isclose(row["inclinacao"], b, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(row["intercepto"], a, rel_tol=1e-6, abs_tol=1e-9)
        assert (fc[fc["cpb_roe"] == film]["previsao"] >= 0).all()


def test_anomaly_score_matches_brute_force(spark, odd):
    decl = spark.read.parquet(f"{odd}/pgdas_declaracao.parquet")
    got = tax.declaration_revenue_anomaly(decl).toPandas().set_index("Pgdasd_ID_Declaracao")
    cur = {r[0] for r in tax.current_ids(decl).select("Pgdasd_ID_Declaracao").collect()}
    rows = decl.dropDuplicates(["Pgdasd_ID_Declaracao"]).toPandas()
    rows = rows[rows["Pgdasd_ID_Declaracao"].isin(cur)]
    assert set(got.index) == set(rows["Pgdasd_ID_Declaracao"])

    def lower_quantile(values, q):
        values = sorted(values)
        return values[max(math.ceil(q * len(values)) - 1, 0)]

    rows["root"] = rows["Cnpjmatriz"].str[:8]
    for root, g in rows.groupby("root"):
        vals = g["Rpa"].dropna().tolist()
        if not vals:
            continue
        med = lower_quantile(vals, 0.5)
        mad = lower_quantile([abs(v - med) for v in vals], 0.5)
        for _, r in g.iterrows():
            s = got.loc[r["Pgdasd_ID_Declaracao"]]
            assert math.isclose(s["mediana"], med)
            if len(vals) >= 3 and mad > 0 and not math.isnan(r["Rpa"]):
                assert math.isclose(s["score"], 0.6745 * (r["Rpa"] - med) / mad, rel_tol=1e-9)
