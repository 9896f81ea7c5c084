"""Outlets given to waiting terminals, against taking all pairs in the order of their distance."""

import math
import random

import duckdb

from fibrelift.plans import placement


def _metres(a, b):
    lat, lon, lat2, lon2 = map(math.radians, (*a, *b))
    inner = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * placement.EARTH_RADIUS * math.asin(math.sqrt(min(inner, 1.0)))


def _nearest_first(terminals, boxes):
    """{terminal: box}: each pair goes together if both are still open when its turn comes."""
    free, got = {b: n for b, _, _, n in boxes}, {}
    pairs = sorted((round(_metres(t[1:3], b[1:3]), 6), b[0], t[0]) for t in terminals for b in boxes)
    for _, box, terminal in pairs:
        if terminal not in got and free[box]:
            got[terminal] = box
            free[box] -= 1
    return got


def _shared(spark, terminals, boxes):
    found = placement.share_outlets(spark.createDataFrame(terminals, "id_reservation_onu long, lat double, lon double"),
                                    spark.createDataFrame(boxes, "id_nap long, lat double, lon double, free_outlets long")).collect()
    assert len({r.id_reservation_onu for r in found}) == len(found)
    return {r.id_reservation_onu: r.id_nap for r in found}


def test_scarce_outlets_go_to_near_terminals_in_several_steps(spark, monkeypatch):
    monkeypatch.setattr(placement, "STEP_PAIRS", 2)
    pick = random.Random(5)
    place = lambda: (-25 + pick.gauss(0, 0.2), -57 + pick.gauss(0, 0.2))
    terminals = [(i, *place()) for i in range(150)]
    boxes = [(i, *place(), pick.randint(1, 4)) for i in range(30)]
    assert _shared(spark, terminals, boxes) == _nearest_first(terminals, boxes)


def test_equal_places_go_by_id_and_far_outlets_are_used(spark):
    # Two boxes and four terminals share a place; the last outlets are across the date line and the ocean.
    terminals = [(4, 10.0, 179.9), (3, 10.0, 179.9), (2, 10.0, 179.9), (1, 10.0, 179.9), (5, -40.0, 20.0)]
    boxes = [(8, 10.0, 179.9, 1), (7, 10.0, 179.9, 1), (9, 10.0, -179.9, 1), (6, 60.0, 20.0, 5)]
    assert _shared(spark, terminals, boxes) == {1: 7, 2: 8, 3: 9, 4: 6, 5: 6}
    assert _shared(spark, terminals, []) == _shared(spark, [], boxes) == {}


def test_waiting_terminals_get_free_outlets_once(spark, data_root):
    folder = f"{data_root}/odd"
    rows = placement.assign_free_outlets(spark, folder).collect()
    inv = placement.Inventory.parquet(spark, folder)
    outlets = placement.free_outlets(inv)
    home = {r.id_nap_salidas: r.id_nap for r in outlets.collect()}
    terminals = [tuple(r)[:3] for r in placement._waiting_terminals(inv).where("usable").select("id_reservation_onu", "lat", "lon").collect()]
    want = _nearest_first(terminals, [tuple(r) for r in placement._free_boxes(inv, outlets).collect()])
    given = [r for r in rows if r.id_nap is not None]
    assert {r.id_reservation_onu: r.id_nap for r in given} == want and want
    assert all(home[r.id_nap_salidas] == r.id_nap for r in given) and len({r.id_nap_salidas for r in given}) == len(given)
    waiting = duckdb.sql(f"SELECT count(*) FROM '{folder}/reservation_onu.parquet' WHERE coalesce(id_cross_port, 0) <= 0").fetchall()[0][0]
    assert len(rows) == waiting and all(r.id_nap_salidas is None and r.distance_m is None for r in rows if r.id_nap is None)
