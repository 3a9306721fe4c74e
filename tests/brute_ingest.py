"""A plain-Python reading of the download rules over the landed pages, used as a test oracle."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

EUROPE_IDS = {1, 2, 3, 5}
CSV_IDS = {1, 2, 7, 10}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def latest(tables_dir: str) -> dict:
    best = {}
    for r in rows(tables_dir, "api_responses"):
        doc = parse(r["body"])
        if r["status"] != 200 or doc is None:
            continue
        key = (r["request_id"], r["page"])
        if key not in best or r["fetched_at"] > best[key][0]["fetched_at"]:
            best[key] = (r, doc)
    return best


def _results(doc):
    res = doc.get("results") if isinstance(doc, dict) else None
    return res if isinstance(res, list) else []


def countries(tables_dir: str, config: list[dict]) -> dict:
    first = {}
    for (rid, page), (r, doc) in sorted(latest(tables_dir).items()):
        if r["endpoint"] != "countries":
            continue
        for pos, c in enumerate(_results(doc)):
            first.setdefault(c.get("code"), c.get("id"))
    return {c["country_code"]: first.get(c["country_code"]) for c in config}


def location_results(tables_dir: str):
    out = []
    for (rid, page), (r, doc) in sorted(latest(tables_dir).items()):
        if r["endpoint"] != "locations":
            continue
        for pos, s in enumerate(_results(doc)):
            coords = s.get("coordinates") or {}
            sensors = [
                (x.get("id"), (x.get("parameter") or {}).get("id"), (x.get("parameter") or {}).get("name"),
                 (x.get("parameter") or {}).get("units"))
                for x in (s.get("sensors") or [])
            ]
            out.append({
                "request_id": rid, "entity_id": r["entity_id"], "monitor": r["monitor"], "page": page, "pos": pos,
                "location_id": s.get("id"), "station_name": s.get("name"), "city": s.get("locality"),
                "latitude": coords.get("latitude"), "longitude": coords.get("longitude"), "sensors": sensors,
                "country": (s.get("country") or {}).get("code"),
            })
    return out


def day_values(tables_dir: str):
    out = []
    for (rid, page), (r, doc) in sorted(latest(tables_dir).items()):
        if r["endpoint"] != "days":
            continue
        for pos, d in enumerate(_results(doc)):
            frm = ((d.get("period") or {}).get("datetimeFrom") or {}) if isinstance(d.get("period"), dict) else {}
            utc = frm.get("utc") if isinstance(frm, dict) else None
            try:
                date = dt.date.fromisoformat(utc[:10]) if isinstance(utc, str) and len(utc) >= 10 else None
            except ValueError:
                date = None
            out.append({"sensor_id": r["entity_id"], "page": page, "pos": pos, "utc": utc, "date": date,
                        "value": d.get("value")})
    return out


def download(tables_dir: str, flag: str, ids: set[int], window=None, n: int = 50):
    config = [c for c in rows(tables_dir, "country_config") if c[flag]]
    api = countries(tables_dir, config)
    names = {c["country_code"]: c["country_name"] for c in config}
    by_id = {v: k for k, v in api.items() if v not in (None, 0)}
    kept, seen = {}, set()
    for s in location_results(tables_dir):
        code = by_id.get(s["entity_id"])
        if code is None or s["monitor"] is not True:
            continue
        if s["latitude"] is None or s["latitude"] == 0:
            continue
        if not any(x[1] in ids for x in s["sensors"]):
            continue
        if (code, s["location_id"]) in seen:
            continue
        seen.add((code, s["location_id"]))
        kept.setdefault(code, [])
        if len(kept[code]) < n:
            kept[code].append(s)
    stations, sensors = [], []
    for code, items in kept.items():
        for rank, s in enumerate(items, 1):
            st = (s["location_id"], s["station_name"] if s["station_name"] is not None else "", s["city"], code,
                  names[code], s["latitude"], s["longitude"])
            stations.append((rank, st))
            for x in s["sensors"]:
                if x[1] in ids:
                    sensors.append((s["location_id"], x[0], x[1], x[2], x[3] if x[3] is not None else "µg/m³", st))
    readings = []
    values = day_values(tables_dir)
    by_sensor = {}
    for v in values:
        by_sensor.setdefault(v["sensor_id"], []).append(v)
    for loc, sid, pid, pname, unit, st in sensors:
        for v in by_sensor.get(sid, []):
            if v["value"] is None or v["value"] < 0:
                continue
            if window and not (v["date"] is not None and window[0] <= v["date"] <= window[1]):
                continue
            readings.append((v["date"], *st, pname, round(v["value"], 4), unit))
    return stations, sensors, readings


def _found(doc, endpoint):
    meta = doc.get("meta") if isinstance(doc, dict) else None
    if not isinstance(meta, dict) or "found" not in meta:
        return 0, False
    raw = meta["found"]
    fallback = 9999999 if endpoint == "days" else 9999
    if raw is None:
        return fallback, False
    text = str(raw)
    bound = ">" in text or "+" in text
    cleaned = text.replace(">", "").replace("<", "")
    if endpoint == "days":
        cleaned = cleaned.replace("+", "")
    try:
        return int(cleaned.strip()), bound
    except ValueError:
        return fallback, bound


def coverage(tables_dir: str):
    attempts = rows(tables_dir, "api_responses")
    best = latest(tables_dir)
    out = {}
    for r in sorted(attempts, key=lambda x: x["fetched_at"]):
        if r["endpoint"] not in ("locations", "days"):
            continue
        info = out.setdefault(r["request_id"], {"pages": set()})
        info.update(endpoint=r["endpoint"], entity_id=r["entity_id"])
        info["pages"].add(r["page"])
    result = []
    for rid, info in out.items():
        failed = sum(1 for p in info["pages"] if (rid, p) not in best)
        seen = sum(len(_results(best[(rid, p)][1])) for p in info["pages"] if (rid, p) in best)
        if (rid, 1) in best:
            declared, bound = _found(best[(rid, 1)][1], info["endpoint"])
        else:
            declared, bound = None, None
        complete = failed == 0 and declared is not None and seen >= declared and not bound
        result.append((rid, info["endpoint"], info["entity_id"], len(info["pages"]), failed, seen, declared, bound, complete))
    return result


def failed_requests(tables_dir: str):
    attempts = rows(tables_dir, "api_responses")
    best = latest(tables_dir)
    per_page, per_request = {}, {}
    for r in attempts:
        per_page.setdefault((r["request_id"], r["page"]), []).append(r)
        per_request[r["request_id"]] = per_request.get(r["request_id"], 0) + 1
    out = []
    for (rid, page), items in per_page.items():
        if (rid, page) not in best:
            last = max(items, key=lambda x: x["fetched_at"])
            out.append((rid, last["endpoint"], last["entity_id"], page, "failed", len(items), last["status"]))
    for rid, endpoint, entity, _, failed, _, _, _, complete in coverage(tables_dir):
        if failed == 0 and not complete:
            out.append((rid, endpoint, entity, None, "short", per_request[rid], None))
    return out


def sensor_inventory(tables_dir: str):
    first = {}
    for s in location_results(tables_dir):
        first.setdefault(s["location_id"], s)
    groups = {}
    for loc, s in first.items():
        for sid, pid, pname, units in s["sensors"]:
            key = (s["country"], s["monitor"], pid, pname, units)
            g = groups.setdefault(key, (set(), set()))
            g[0].add(loc)
            g[1].add(sid)
    return [(*k, len(v[0]), len(v[1])) for k, v in groups.items()]
