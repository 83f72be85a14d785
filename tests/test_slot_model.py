"""Slot events, labels and scores against a plain sequential model of the rules."""

import random

import pytest

from quarry.plans import vending

FLAVORS = ["lime", "kiwi", "pear", "plum", "fig"]


def _made_up_log(seed: int, stations: int = 3, lines: int = 60):
    """Made-up dispense logs: sales lower one slot, refills reset another to 500."""
    rng = random.Random(seed)
    rows = []
    for st in range(1, stations + 1):
        stock = {s: rng.choice(FLAVORS) for s in (1, 2, 3)}
        levels = {1: 500, 2: 500, 3: 500}
        for line in range(1, lines + 1):
            refill = None
            if rng.random() < 0.1:
                refill = rng.choice([1, 2, 3])
                stock[refill] = rng.choice(FLAVORS)
            if rng.random() < 0.25:
                flavor = "water"
            else:
                slot = rng.choice([s for s in (1, 2, 3) if s != refill] or [1])
                flavor = stock[slot]
                levels[slot] = max(0, levels[slot] - (1 if rng.random() < 0.9 else levels[slot]))
            if refill is not None:
                levels[refill] = 500
            text = ",".join(str(levels[s]) for s in (1, 2, 3))
            rows.append((st, line, flavor, text))
    return rows


def _model(rows):
    """The rules, one station at a time, in line order."""
    out = {}
    by_station = {}
    for st, line, flavor, text in rows:
        by_station.setdefault(st, []).append((line, flavor, [int(x) for x in text.split(",")]))
    for st, seq in by_station.items():
        seq.sort()
        prev = [500, 500, 500]
        events = []
        for line, flavor, lv in seq:
            d = [prev[i] - lv[i] for i in range(3)]
            used = d.index(max(d)) + 1
            refill = d.index(min(d)) + 1 if min(d) < 0 else None
            events.append((line, flavor, lv, used, refill))
            prev = lv
        for s in (1, 2, 3):
            epochs, cur = [], []
            for ev in events:
                if ev[4] == s and cur:
                    epochs.append(cur)
                    cur = []
                cur.append(ev)
            epochs.append(cur)
            for ep in epochs:
                obs = [ev[1] if ev[3] == s and ev[1] != "water" else None for ev in ep]
                first = next((o for o in obs if o is not None), None)
                last = None
                for ev, o in zip(ep, obs):
                    if o is not None:
                        last = o
                    label = last if last is not None else first
                    line, flavor, lv = ev[0], ev[1], ev[2]
                    if flavor == "water":
                        score = None
                    elif label is not None and label == flavor:
                        score = 2
                    elif lv[s - 1] > 0:
                        score = -1
                    else:
                        score = None
                    out[(st, line, s)] = (ev[3], ev[4], label, score)
    return out


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_slots_match_sequential_model(spark, monkeypatch, seed):
    monkeypatch.setattr(vending, "LINE_BUCKET", 5)
    rows = _made_up_log(seed)
    log = spark.createDataFrame(rows, "station_id long, line_no int, flavor_name string, flavor_levels_after string")
    typed = log.select(
        "station_id", "line_no", "flavor_name",
        *[vending.F.split("flavor_levels_after", ",").getItem(i - 1).cast("int").alias(f"flav{i}_lvl_after") for i in (1, 2, 3)],
    )
    events = vending.slot_events(typed)
    long = vending.by_slot(vending.slot_labels(events)).collect()
    ev = {(r["station_id"], r["line_no"]): (r["used_slot"], r["refill_slot"]) for r in events.collect()}
    want = _model(rows)
    assert len(long) == len(want)
    for r in long:
        key = (r["station_id"], r["line_no"], r["slot"])
        used, refill, label, _ = want[key]
        assert ev[(r["station_id"], r["line_no"])] == (used, refill), key
        assert r["label"] == label, key
