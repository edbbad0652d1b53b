"""Change histories and flattened records against plain folds over the same rows."""

import json
import random

import pytest

from almanac.plans import history, mirror
from tests.conftest import data_dir
from tests.test_sync import fetch, frames, landed_row, page


def events_by_folding(names, pages, landed, remote):
    """Apply each page in time order and note every change of a folder."""
    state, events, served = {}, [], {}
    for url, at, status in remote:
        served.setdefault(url, []).append((at, -status))
    for dest, name in landed:
        state.setdefault(dest, set()).add(name)
    for page_id, base, dest, at, status in sorted(pages, key=lambda p: (p[3], p[0])):
        listed, present = names.get(page_id, set()), state.setdefault(dest, set())
        if status != 200 or not listed:
            continue
        events += [(dest, n, page_id, "remove", at) for n in present - listed]
        present &= listed
        for n in listed - present:
            fetches = [f for f in served.get(base + n, []) if f[0] <= at]
            if fetches and max(fetches)[1] == -200:
                present.add(n)
                events.append((dest, n, page_id, "add", at))
    return sorted(events)


def expected_events(pages, landed, remote):
    names = {}
    for r in mirror.listing_names(pages).collect():
        names.setdefault(r.page_id, set()).add(r.name)
    return events_by_folding(names, [tuple(r) for r in pages.select("page_id", "base_url", "dest", "fetched_at", "http_status").collect()],
                             [tuple(r) for r in landed.select("dest", "name").collect()],
                             [tuple(r) for r in remote.select("url", "fetched_at", "http_status").collect()])


def test_mirror_events_match_a_fold_on_random_histories(spark):
    rng = random.Random(5)
    pool = [f"f{i}.txt" for i in range(6)]
    for trial in range(5):
        pages = [page(i, rng.sample(pool, rng.randint(0, 5)), rng.randint(0, 30), rng.choice([200, 200, 200, 503]))
                 for i in range(1, 25)]
        tables = frames(spark, pages, [landed_row(n) for n in rng.sample(pool, 3)],
                        [fetch(rng.choice(pool), rng.randint(0, 30), rng.choice([200, 200, 404])) for _ in range(25)])
        got = sorted(map(tuple, history.mirror_history(*tables).collect()))
        assert got == expected_events(*tables), trial


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mirror_events_end_in_the_replayed_state(spark, folder):
    root = f"{data_dir()}/{folder}"
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("listing_pages", "landed_files", "remote_files")]
    got = sorted(map(tuple, history.mirror_history_job(spark, root).collect()))
    assert got == expected_events(*tables) and got
    last = {}
    for dest, name, page_id, event, at in sorted(got, key=lambda e: (e[4], e[2])):
        assert last.get((dest, name), (None,))[0] != event  # events alternate
        last[dest, name] = event, at
    held = {(*k, at) for k, (event, at) in last.items() if event == "add"}
    held |= {(r.dest, r.name, None) for r in tables[1].collect() if (r.dest, r.name) not in last}
    assert held == {tuple(r) for r in mirror.replay_history(*tables).collect()}


def changes_by_folding(rows, pairs):
    """Compare each valid response with the one before it."""
    out, before = [], {}
    for r in sorted(rows, key=lambda r: (r.requested_at, r.response_id)):
        old_text, old = before.get(r.endpoint, (None, {}))
        new = pairs.get(r.response_id, {})
        before[r.endpoint] = r.text, new
        if r.text == old_text:
            continue
        found = [(k, "added" if k not in old else "removed" if k not in new else "changed", old.get(k), new.get(k))
                 for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]]
        for (nation, year), change, a, b in found or [((None, None), "text", None, None)]:
            out.append((r.endpoint, r.response_id, r.requested_at, nation, year, change, a, b))
    return sorted(out, key=repr)


def test_records_of_responses_are_never_broadcast(spark, sf01):
    changes = history.snapshot_changes(spark.read.parquet(f"{sf01}/api_responses.parquet"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def flattened_by_json(snapshots):
    out = []
    for r in snapshots.collect():
        doc = json.loads(r.snapshot)
        data = doc.get("data") if isinstance(doc, dict) else None
        for n, record in enumerate(data if isinstance(data, list) else [], 1):
            for field, v in record.items() if isinstance(record, dict) else ():
                kind = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(v), "number")
                text = v if kind == "string" else str(v).lower() if kind == "boolean" else None
                out.append((r.endpoint, r.response_id, n, field, kind, text, float(v) if kind == "number" else None,
                            v if kind in ("object", "array") else None))
    return sorted(out, key=repr)


def flattened(df):
    return sorted(((*r[:7], None if r[7] is None else json.loads(r[7])) for r in map(tuple, df.collect())), key=repr)
