"""Re-running saved tiles together equals running each tile's query on its own."""

from __future__ import annotations

import json

from gridlake import queries as q
from gridlake.functions.filters import Filters

ONE_BY_ONE = {
    "executive_summary": q.executive_summary,
    "regional_impact": q.regional_impact,
    "kpi_trend": q.kpi_trend,
    "reliability_trend": q.reliability_trend,
    "outage_causes": q.outage_causes,
    "feeder_risk": q.feeder_risk_top,
    "exposure_trend": lambda s, r, f: q.exposure_trend(s, r),
    "anomaly_trend": lambda s, r, f: q.anomaly_trend(s, r),
    "load_weather": lambda s, r, f: q.heatwave_load_weather(s, r),
}


def _norm(rows):
    return [json.dumps({k: None if v is None else str(v) for k, v in r.items()}, sort_keys=True) for r in rows]


def test_rerun_equals_each_tile_alone(spark, odd_dir):
    rows = q.saved_tile_rerun(spark, odd_dir).collect()
    by_item: dict[str, list] = {}
    for r in rows:
        if r["row_no"] is not None:
            by_item.setdefault(r["item_id"], []).append((r["row_no"], json.loads(r["row_json"])))
    items = spark.read.parquet(f"{odd_dir}/report_items.parquet").collect()
    for it in items:
        want = [json.loads(x) for x in ONE_BY_ONE[it["visual_id"]](spark, odd_dir, Filters.from_json(it["filters_json"])).toJSON().collect()]
        got = [j for _, j in sorted(by_item.get(it["item_id"], []), key=lambda t: t[0])]
        assert _norm(got) == _norm(want), (it["item_id"], it["visual_id"], it["filters_json"])


def test_rerun_of_made_up_tiles(spark, small_dir):
    from datetime import datetime

    from gridlake.operators import tile_rerun
    from gridlake.plans.layers import GridLayers

    # Made-up saved tiles: a region that matches nothing, an unknown period, bad text.
    rows = [
        ("t1", "executive_summary", '{"region": "Nowhere"}'),
        ("t2", "regional_impact", '{"period": "Last week"}'),
        ("t3", "kpi_trend", "{not json"),
        ("t4", "feeder_risk", '{"risk": "Critical", "period": "July heat wave"}'),
    ]
    items = spark.createDataFrame(
        [(i, "r1", "owner@example.test", v, f, "tile", n, datetime(2026, 8, 1)) for n, (i, v, f) in enumerate(rows)],
        "item_id STRING, report_id STRING, owner_email STRING, visual_id STRING, filters_json STRING, "
        "title STRING, position INT, created_at TIMESTAMP",
    )
    layers = GridLayers(spark, small_dir)
    stamp = datetime(2026, 9, 1, 12, 0)
    out = tile_rerun.rerun_tiles(items, layers.executive_kpis, layers.feeder_risk, layers.outage_root_cause,
                                 layers.load_weather, stamp).collect()
    by_item: dict[str, list] = {}
    for r in out:
        by_item.setdefault(r["item_id"], []).append(r)
    assert [json.loads(r["row_json"]) for r in by_item["t1"]] == [{"last_refreshed_at": "8:00 AM"}]
    assert [r["row_json"] for r in by_item["t2"]] == [None]
    assert len(by_item["t3"]) == 12
    want = q.feeder_risk_top(spark, small_dir, Filters(risk="Critical")).count()
    assert len([r for r in by_item["t4"] if r["row_no"] is not None]) == want
