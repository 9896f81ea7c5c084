"""Pipelines on small hand-made inventories (all names, MACs and bodies are made up for the tests)."""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fibrelift import Inventory
from fibrelift.sources.schemas import schema_of
from fibrelift.sources.target import CTOS

T0 = datetime(2026, 11, 2, 6, 0, 0)


def rows(table, *dicts):
    names = schema_of(table).fieldNames()
    return [tuple(d.get(n) for n in names) for d in dicts]


def answer(minutes, endpoint, page, body, status=200, method="GET", key=None):
    return {"fetched_at": T0 + timedelta(minutes=minutes), "method": method, "endpoint": endpoint, "page": page,
            "request_key": key, "status": status, "body": body}


PROJECT = answer(0, "ospmanager/projects", None, '{"items": [{"id": 7, "name": "P"}], "total": 1}')


def test_snapshot_keeps_latest_usable_fetch_per_page(spark):
    ep = "ospmanager/projects/7/ctos"
    log = [
        PROJECT,
        answer(1, ep, 1, '[{"id": 1, "name": "A"}]'),
        answer(2, ep, 1, '[{"id": 2, "name": "B"}, {"id": 3, "name": "C"}]'),
        answer(3, ep, 0, '[{"id": 4, "name": "D"}]'),
        answer(4, ep, 0, '[{"id": 5, "na'),
        answer(5, ep, 0, "<html>bad gateway</html>", status=502),
        answer(6, ep, 0, None, status=0),
        answer(7, "ospmanager/projects/7/onus", None, '[{"id": 9, "name": "M"}]'),
        answer(7, "ospmanager/projects/7/onus", None, '[{"id": 9, "name": "M"}]'),
    ]
    inv = Inventory.rows(spark, {"api_responses": rows("api_responses", *log)})
    ctos = {r["pos"]: (r["id"], r["name"]) for r in inv.target.collection(CTOS).collect()}
    assert ctos == {0: (4, "D"), 1: (2, "B"), 2: (3, "C")}
    onus = inv.target.elements(F.col("endpoint") == "ospmanager/projects/7/onus").collect()
    assert [(r["pos"], r["page"], r["idx"], r["id"]) for r in onus] == [(0, None, 0, 9)]


def test_snapshot_orders_null_page_first_and_keeps_page_zero_apart(spark):
    ep = "ospmanager/projects/7/ctos"
    log = [
        PROJECT,
        answer(1, ep, 2, '{"items": [{"id": 30, "name": "P2"}]}'),
        answer(2, ep, 0, '[{"id": 10, "name": "P0"}, {"id": 11, "name": "P0b"}]'),
        answer(3, ep, None, '{"content": [{"id": 1, "name": "N"}]}'),
        answer(4, ep, -1, '[{"id": 5, "name": "M1"}]'),
        answer(5, ep, None, '[{"id": 2, "name": "N-older"}]', status=200, method="POST"),
    ]
    inv = Inventory.rows(spark, {"api_responses": rows("api_responses", *log)})
    got = sorted((r["pos"], r["page"], r["id"]) for r in inv.target.elements(F.col("endpoint") == ep).collect())
    assert got == [(0, None, 1), (1, -1, 5), (2, 0, 10), (3, 0, 11), (4, 2, 30)]


def _network(spark, ctos_body, onus_body):
    nap = rows("nap", {"id_nap": 1, "codigo": "BOX-1"}, {"id_nap": 2, "codigo": "BOX-2"}, {"id_nap": 3, "codigo": "BOX-3"})
    outlets = rows("nap_salidas", {"id_nap_salidas": 10, "id_nap": 1, "salida": 3},
                   {"id_nap_salidas": 20, "id_nap": 2, "salida": 1}, {"id_nap_salidas": 30, "id_nap": 1, "salida": 9},
                   {"id_nap_salidas": 40, "id_nap": 3, "salida": 1})
    trunks = rows("troncales_nap", *[{"id_troncales_nap": t, "id_armarios": 5, "id_nap_salidas": o, "codigo": f"T{t}"}
                                     for t, o in [(100, 10), (200, 20), (300, 30), (400, 40)]])
    splitter = rows("splitter", {"id_splitter": 50, "id_armario": 5, "codigo": "SP-1", "salidas": 8})
    patches = rows("cross_port", *[{"id_cross_port": c, "id_splitter": 50, "salida": 1, "id_troncales_nap": t}
                                   for c, t in [(1000, 100), (2000, 200), (3000, 300), (4000, 400)]])
    terminals = rows("reservation_onu", *[{"id_reservation_onu": i, "mac": m, "id_cross_port": c} for i, m, c in [
        (1, "AA", 1000), (2, "BB", 2000), (3, "CC", None), (5, "FF", 3000), (6, "GG", 4000), (7, "AA", 1000)]])
    ep = "ospmanager/projects/7/"
    log = rows("api_responses", PROJECT, answer(1, ep + "ctos", 0, ctos_body), answer(1, ep + "onus", 0, onus_body))
    return Inventory.rows(spark, {"nap": nap, "nap_salidas": outlets, "troncales_nap": trunks, "splitter": splitter,
                                  "cross_port": patches, "reservation_onu": terminals, "api_responses": log})


def test_stream_restart_converges_to_batch(spark, data_root, scratch_dir):
    from fibrelift.streaming.latest_pages import latest_pages_batch, read_page_table, start_latest_pages

    responses = spark.read.schema(schema_of("api_responses")).parquet(f"{data_root}/odd/api_responses.parquet")
    src = os.path.join(scratch_dir, "src")
    late = responses.where(F.col("fetched_at") >= F.lit("2026-11-02 12:00:00").cast("timestamp"))
    early = responses.where(~(F.col("fetched_at") >= F.lit("2026-11-02 12:00:00").cast("timestamp"))
                            | F.col("fetched_at").isNull())
    late.write.parquet(os.path.join(src, "part=1"))
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    start_latest_pages(spark, src, table, ckpt).awaitTermination()
    early.write.parquet(os.path.join(src, "part=2"))
    start_latest_pages(spark, src, table, ckpt).awaitTermination()
    got = read_page_table(spark, table)
    want = latest_pages_batch(responses)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_writes_only_changed_pages(spark, scratch_dir):
    from fibrelift.streaming.latest_pages import latest_pages_batch, read_page_table, start_latest_pages

    at = lambda minute: datetime(2026, 1, 1, 0, minute)
    get = lambda minute, page, body, status=200: (at(minute), "GET", "vlan", page, None, status, body)
    batches = [[get(5, 1, "[1]"), get(5, 1, "[2, 2]"), get(6, 0, "[3]"), get(6, None, "[]")],
               [get(4, 1, "[1, 1, 1]"), get(5, 1, "[2, 2]"), get(5, 1, "[1]"), get(9, 1, "[1", 200), get(9, 1, None, 0)],
               [get(7, 1, "[1, 2, 3]"), get(8, None, "[4]")]]
    src, table, ckpt = (os.path.join(scratch_dir, name) for name in ("src", "table", "ckpt"))
    written = []
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema_of("api_responses")).coalesce(1).write.parquet(f"{src}/part={i}")
        start_latest_pages(spark, src, table, ckpt).awaitTermination()
        written.append(spark.read.parquet(table).count())
        responses = spark.createDataFrame(sum(batches[:i + 1], []), schema_of("api_responses"))
        assert sorted(read_page_table(spark, table).collect(), key=str) == sorted(latest_pages_batch(responses).collect(), key=str)
    assert written == [3, 3, 5]


def test_box_pages_are_disjoint_and_complete(spark, data_root):
    from fibrelift.plans.boxes import box_page, dedupe_box_codes

    path = f"{data_root}/sf0.001"
    total = dedupe_box_codes(spark, path).count()
    seen = []
    for offset in range(0, total + 20, 20):
        seen += [r["id_nap"] for r in box_page(spark, path, limit=20, offset=offset).collect()]
    assert len(seen) == len(set(seen)) == total


def test_a_line_break_at_the_end_is_no_end(spark):
    from fibrelift.functions.columns import _CLEAN_COORDINATE

    rows = spark.createDataFrame([("-25.5",), ("-25.5\n",)], "v string").select(F.col("v").rlike(_CLEAN_COORDINATE)).collect()
    assert [r[0] for r in rows] == [True, False]


def test_cto_payload_ports_match_port_layout(spark, data_root):
    from fibrelift.plans.boxes import box_port_layout, build_ctos

    path = f"{data_root}/sf0.001"
    nested = set()
    for r in build_ctos(spark, path).collect():
        body = json.loads(r["body"])
        assert len(body["splitters"]) == r["splitter_count"]
        for s in body["splitters"]:
            for i, p in enumerate(s["ports"]):
                nested.add((r["id_nap"], s["name"], i, p["name"], p["type"]))
    flat = box_port_layout(spark, path).join(
        spark.read.parquet(f"{path}/splitter.parquet").select("id_splitter", F.col("codigo").alias("sname")),
        "id_splitter")
    flat_set = {(r["id_nap"], r["sname"], r["port_index"], r["port_name"], r["port_type"]) for r in flat.collect()}
    assert nested == flat_set


def test_flat_tables_from_the_planning_database(spark, scratch_dir):
    from fibrelift.sources.planning import raw_schema, write_flat_tables

    rows = {"ciudades": [(1, "Luque")], "reservation_pppoe": [(11, 1, "made-up user", "made-up word")],
            "usuarios": [(10, "A", None, None, None, None, None, 2), (11, "B", None, None, None, None, None, 1)]}
    raw = lambda name: spark.createDataFrame(rows[name], raw_schema(name))
    write_flat_tables(raw, scratch_dir, ("usuarios",))
    got = Inventory.parquet(spark, scratch_dir)["usuarios"].orderBy("id_usuarios").select("nombre", "ciudad", "pppoe_username").collect()
    assert [tuple(r) for r in got] == [("A", None, None), ("B", "Luque", "made-up user")]


def test_nearest_box_across_the_date_line_and_at_equal_places(spark):
    from fibrelift.plans.placement import nearest_boxes

    boxes = spark.createDataFrame([(7, 10.0, 179.9, 1), (3, 10.0, 179.9, 2), (1, 10.0, -170.0, 1), (2, -89.9, 10.0, 4)],
                                  "id_nap long, lat double, lon double, free_outlets long")
    places = spark.createDataFrame([(10.0, -179.9), (10.0, -171.0), (-89.9, -170.0)], "lat double, lon double")
    got = {r["lon"]: (r["id_nap"], r["free_outlets"]) for r in nearest_boxes(places, boxes).collect()}
    assert got == {-179.9: (3, 2), -171.0: (1, 1), -170.0: (2, 4)}
    assert nearest_boxes(places, boxes.limit(0)).count() == 0


def test_nearest_free_box_equals_all_pairs(spark, data_root):
    from importlib import resources

    import duckdb

    from fibrelift.plans.placement import nearest_free_box

    con = duckdb.connect()
    for t in ("nap", "nap_salidas", "troncales_nap", "cross_port", "reservation_onu"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/odd/{t}.parquet')")
    want = {r[0]: r[1:] for r in con.execute(resources.files("fibrelift.plans").joinpath("sql", "nearest_free_box.sql").read_text()).fetchall()}
    got = {r[0]: r[1:] for r in nearest_free_box(spark, f"{data_root}/odd").collect()}
    assert got.keys() == want.keys()
    for key, (box, metres, free) in want.items():
        assert got[key][0] == box and got[key][2] == free
        assert metres is None and got[key][1] is None or abs(got[key][1] - metres) < 1e-3
