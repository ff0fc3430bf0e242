"""Row-at-a-time statement of the value semantics, for checking the Spark plans.

It walks each value config's readings in order the way a single process
would, keeping the samples of the open epoch in a list.
"""

from __future__ import annotations

import json
import math
import re

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def number(v):
    if v is None:
        return None
    s = v.strip(" ")
    if not NUMBER.match(s):
        return None
    x = float(s)
    return x if math.isfinite(x) else None


def usable(measurements):
    """Good-quality, digit-time readings; one per (id, t, v) with the lowest seq."""
    best = {}
    cols = measurements
    for seq, id_, v, q, t in zip(cols["seq"], cols["id"], cols["v"], cols["q"], cols["t"]):
        if q is not True or t is None or not re.fullmatch(r"[0-9]+", t):
            continue
        key = (id_, t, v)
        if key not in best or seq < best[key][0]:
            best[key] = (seq, id_, v, int(t))
    return list(best.values())


def _aggregate(samples, method):
    values = [x for x, _ in samples[:-1]]
    dts = [samples[i + 1][1] - samples[i][1] for i in range(len(samples) - 1)]
    if method == "min":
        return min(values)
    if method == "max":
        return max(values)
    total = sum(dts)
    return None if total == 0 else sum(x * d for x, d in zip(values, dts)) / total


def _threshold_starts(rows, tag, config):
    """Readings of a numeric state tag that start a band event."""
    spec = json.loads(config)
    bounds, labels = spec["bounds"], spec["labels"]
    readings = sorted((t, seq, number(v)) for seq, i, v, t in rows if i == tag and number(v) is not None)
    starts, previous = [], None
    for t, seq, x in readings:
        band = sum(1 for b in bounds if b <= x)
        if band != previous:
            starts.append((t, seq, labels[band]))
        previous = band
    return starts


def value_rows(tables, close="all", method="discrete"):
    rows = usable(tables["measurements"])
    sc, vc = tables["state_config"], tables["value_config"]
    groups = {g: (tag, cfg) for g, tag, m, cfg in zip(sc["id"], sc["tag_uuid"], sc["method"], sc["config"]) if m == method}
    out = []
    for cid, gid, tag, agg, slot in zip(vc["id"], vc["state_config_id"], vc["tag_uuid"], vc["aggregation"], vc["slot"]):
        if gid not in groups or agg not in ("mean", "min", "max"):
            continue
        state_tag, state_cfg = groups[gid]
        if method == "discrete":
            points = [(t, seq, 0, None) for seq, i, v, t in rows if i == state_tag and v is not None]
        else:
            points = [(t, seq, 0, None) for t, seq, _ in _threshold_starts(rows, state_tag, state_cfg)]
        points += [(t, seq, 1, number(v)) for seq, i, v, t in rows if i == tag and number(v) is not None]
        points.sort()
        closes = close == "all" or slot == 0
        samples, last_state = None, None
        for t, seq, kind, x in points:
            event = "Unknown" if last_state is None else f"{gid}_{last_state}"
            if kind == 0:
                if samples is not None and closes:
                    samples.append((None, t))
                    out.append((cid, event, _aggregate(samples, agg), t, len(samples) - 1, True, seq))
                    carried = next(v for v, _ in reversed(samples) if v is not None)
                    samples = [(carried, t)]
                last_state = t
            elif samples is None:
                samples = [(x, t)]
            else:
                samples.append((x, t))
                out.append((cid, event, _aggregate(samples, agg), t, len(samples) - 1, False, seq))
    return out
