"""Payload jobs checked against plain-Python recomputations from the Parquet files.

The payload bodies carry a run time or variant-built blocks, so these jobs are compared field by field
with a straightforward (row-by-row, single-machine) reading of the same rules.
"""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

DATA_SETS = ["sf0.001", "odd"]

_NUMBER = re.compile(r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)")


def table(folder, name):
    df = pq.read_table(f"{folder}/{name}.parquet").to_pandas()
    return df.astype(object).where(df.notna(), None)


def records(folder, name):
    """Rows as dicts with Python values (integers stay integers next to NULLs)."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def leading_number(text):
    if text is None:
        return 0.0
    m = _NUMBER.match(text)
    return float(m.group(1)) if m else 0.0


def elements_of(body, endpoint):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(value, list):
        return value
    if isinstance(value, dict):
        for field in ("items", "content"):
            if isinstance(value.get(field), list):
                return value[field]
        if re.search(r"/[0-9]+$", endpoint):
            return [value]
    return None


def snapshot(responses, endpoint):
    """Elements of the current pages of one endpoint, in collection order (list index = pos)."""
    best = {}
    rows = responses[(responses["method"] == "GET") & (responses["status"] == 200)
                     & (responses["endpoint"] == endpoint)]
    for r in rows.itertuples():
        els = elements_of(r.body, endpoint)
        if els is None:
            continue
        key = (r.fetched_at, r.body)
        if r.page not in best or key > best[r.page][0]:
            best[r.page] = (key, els)
    out = []
    for page in sorted(best, key=lambda p: (p is not None, p or 0)):
        out.extend(best[page][1])
    return out


def field(element, name):
    return element.get(name) if isinstance(element, dict) else None


def project_id(responses):
    for e in snapshot(responses, "ospmanager/projects"):
        pid = field(e, "id")
        if isinstance(pid, int) and not isinstance(pid, bool):
            return pid
    return None


def first_id_by(elements, key, value):
    for e in elements:
        if field(e, key) == value and value is not None:
            return field(e, "id")
    return None


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_terminal_payloads_match_row_by_row_reading(spark, data_root, data_set):
    from fibrelift.plans.terminals import build_onus

    folder = f"{data_root}/{data_set}"
    responses = table(folder, "api_responses")
    pid = project_id(responses)
    ctos = snapshot(responses, f"ospmanager/projects/{pid}/ctos") if pid is not None else []
    types = snapshot(responses, "ospmanager/onu-types")

    def by_id(name, key):
        return {row[key]: row for row in table(folder, name).to_dict("records") if row[key] is not None}

    cross, trunks = by_id("cross_port", "id_cross_port"), by_id("troncales_nap", "id_troncales_nap")
    outlets, boxes = by_id("nap_salidas", "id_nap_salidas"), by_id("nap", "id_nap")
    users = by_id("usuarios", "id_usuarios")

    def box_code(t):
        cp = cross.get(t["id_cross_port"])
        tr = trunks.get(cp["id_troncales_nap"]) if cp else None
        ns = outlets.get(tr["id_nap_salidas"]) if tr else None
        nap = boxes.get(ns["id_nap"]) if ns else None
        return nap["codigo"] if nap else None

    want = {}
    for t in table(folder, "reservation_onu").to_dict("records"):
        code = box_code(t)
        type_id = first_id_by(types, "model", t["onu_type_name"])
        if code is None or not any(field(e, "model") == t["onu_type_name"] for e in types):
            continue
        u = users.get(t["id_usuarios"])
        for pos, e in enumerate(ctos):
            if field(e, "name") == code:
                want[(pos, t["id_reservation_onu"])] = (
                    code, t["mac"], t["mac"], u["direccion"] if u else None,
                    leading_number(t["latitude"]), leading_number(t["longitude"]), type_id)

    got = {}
    for row in build_onus(spark, folder).collect():
        got[(row["cto_pos"], row["id_reservation_onu"])] = (
            row["cto_name"], row["name"], row["mac_address"], row["address"], row["latitude"], row["longitude"],
            row["type"])
        body = json.loads(row["body"])
        assert body["type"] == row["type"] and body["macAddress"] == row["mac_address"]
    assert want and any(w[3] is None for w in want.values())
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g[:4] == w[:4] and g[6] == w[6], key
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0) for a, b in zip(g[4:6], w[4:6])), key


def nonempty(v):
    return v is not None and v not in ("", "0")


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_box_payloads_match_row_by_row_reading(spark, data_root, data_set):
    from fibrelift.plans.boxes import build_ctos

    folder = f"{data_root}/{data_set}"
    responses = table(folder, "api_responses")
    naps = records(folder, "nap")
    outlets = records(folder, "nap_salidas")
    trunks = records(folder, "troncales_nap")
    splitters = records(folder, "splitter")

    kept = {}
    for n in naps:
        if n["codigo"] not in kept or n["id_nap"] < kept[n["codigo"]]["id_nap"]:
            kept[n["codigo"]] = n
    want = {}
    if project_id(responses) is not None:
        for n in kept.values():
            box_outlets = {o["id_nap_salidas"] for o in outlets
                           if o["id_nap"] == n["id_nap"] and o["id_nap"] is not None}
            cabinets = {t["id_armarios"] for t in trunks
                        if t["id_nap_salidas"] in box_outlets and t["id_armarios"] is not None}
            mine = sorted((s for s in splitters if s["id_armario"] in cabinets), key=lambda s: s["id_splitter"])
            layout = []
            for s in mine:
                outs = s["salidas"] if s["salidas"] is not None and s["salidas"] >= 1 else 0
                layout.append((s["codigo"], "SPLITTER_1X" + (str(s["salidas"]) if s["salidas"] is not None else "2"),
                               "BALANCING_50x50" if s["salidas"] == 2 else None,
                               ["input 0"] + [f"output {i}" for i in range(1, outs + 1)]))
            want[n["id_nap"]] = (n["codigo"], leading_number(n["latitude"]), leading_number(n["longitude"]),
                                 n["comentario"], len(layout), sum(len(x[3]) for x in layout), layout)

    got = {}
    for row in build_ctos(spark, folder).collect():
        body = json.loads(row["body"])
        layout = [(s["name"], s["type"], s["balancing"], [p["name"] for p in s["ports"]]) for s in body["splitters"]]
        assert body["name"] == row["name"] and body["note"] == row["note"]
        got[row["id_nap"]] = (row["name"], row["latitude"], row["longitude"], row["note"], row["splitter_count"],
                              row["port_count"], layout)
    assert want and any(w[4] == 0 for w in want.values()) and any(w[4] > 1 for w in want.values())
    assert got == want
