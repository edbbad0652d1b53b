"""Sync planning, one sync run with file effects, and the replay of history."""

import datetime as dt
import os
import random

from almanac.plans import mirror

PAGES = "page_id bigint, base_url string, dest string, fetched_at timestamp_ntz, http_status int, html string"
LANDED = "path string, dest string, name string, size_bytes bigint, modified_at timestamp_ntz, md5 string"
REMOTE = "url string, fetched_at timestamp_ntz, http_status int, etag string, content binary"
T0 = dt.datetime(2020, 1, 1)


# Listing pages, landed files and fetches below are made up for the tests.
def page(i, names, day, status=200, base="https://h.example/d/", dest="/land/d"):
    html = "".join(f'<a href="{n}">{n}</a>' for n in names)
    return (i, base, dest, T0 + dt.timedelta(days=day), status, html)


def landed_row(name, size=1, dest="/land/d"):
    return (f"{dest}/{name}", dest, name, size, T0, None)


def fetch(name, day, status=200, content=b"x", base="https://h.example/d/"):
    return (base + name, T0 + dt.timedelta(days=day), status, "e" if status == 200 else None,
            content if status == 200 else None)


def frames(spark, pages, landed, remote):
    return (spark.createDataFrame(pages, PAGES), spark.createDataFrame(landed, LANDED),
            spark.createDataFrame(remote, REMOTE))


def plan_of(spark, pages, landed):
    p, l_, _ = frames(spark, pages, landed, [])
    return {(r.name, r.action) for r in mirror.sync_plan(p, l_).collect()}


def test_plan_scenarios(spark):
    assert plan_of(spark, [page(1, ["a.txt", "b.txt"], 0)], []) == {("a.txt", "add"), ("b.txt", "add")}
    assert plan_of(spark, [page(1, ["b.txt", "c.txt"], 0)], [landed_row("a.txt"), landed_row("b.txt")]) == \
        {("a.txt", "delete"), ("b.txt", "keep"), ("c.txt", "add")}
    # Hidden and empty landed files are part of the inventory.
    assert plan_of(spark, [page(1, ["_a.txt"], 0)], [landed_row("_a.txt"), landed_row("zero.txt", 0)]) == \
        {("_a.txt", "keep"), ("zero.txt", "delete")}
    # The latest good page is the listing; a later failed page does not count.
    assert plan_of(spark, [page(1, ["a.txt"], 0), page(2, ["b.txt"], 1), page(3, ["c.txt"], 2, 503)], []) == \
        {("b.txt", "add")}


def test_summary_laws(spark, sf01):
    p, l_, _ = mirror._tables(spark, sf01)
    for r in mirror.sync_summary(mirror.sync_plan(p, l_)).collect():
        assert r.n_source + r.n_delete == r.n_landed + r.n_add
        assert r.n_keep <= min(r.n_source, r.n_landed)


def test_sync_run_effects_and_rerun(spark, tmp_dir):
    pages = [page(1, ["a.txt", "b.txt", "gone.txt"], 0)]
    landed = [landed_row("old.txt"), landed_row("a.txt")]
    remote = [fetch("b.txt", 0, content=b"bee"), fetch("gone.txt", 0, status=404)]
    p, l_, r = frames(spark, pages, landed, remote)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing + "/land/d/sub")
    with open(landing + "/land/d/old.txt", "w") as fh:
        fh.write("stale")
    status = mirror.sync_mirror(spark, p, l_, r, os.path.join(tmp_dir, "run"), landing).collect()
    got = {(x.name, x.action, x.status, x.error) for x in status}
    assert got == {("a.txt", "keep", "unchanged", None), ("b.txt", "add", "ok", None),
                   ("gone.txt", "add", "failed", "404"), ("old.txt", "delete", "deleted", None)}
    # Stale files are listed in the deletion manifest, never removed here.
    assert sorted(os.listdir(landing + "/land/d")) == ["b.txt", "old.txt", "sub"]
    manifest = spark.read.parquet(os.path.join(tmp_dir, "run", "effects")).collect()
    assert {(r.name, r.effect) for r in manifest} == {("b.txt", "written"), ("old.txt", "listed")}
    with open(landing + "/land/d/b.txt", "rb") as fh:
        assert fh.read() == b"bee"
    again = mirror.sync_mirror(spark, p, l_, r, os.path.join(tmp_dir, "run"), landing)
    assert {tuple(x) for x in again.collect()} == {tuple(x) for x in status}
    state = {(x.name, x.n_bytes) for x in mirror.state_after(mirror.mirror_plan(p, l_, r), l_).collect()}
    assert state == {("a.txt", 1), ("b.txt", 3)}


def test_empty_listing_refuses_purge_and_failed_listing(spark):
    pages = [page(1, [], 0), page(2, ["x.txt"], 0, dest="/land/e", base="https://h.example/e/"),
             page(3, [], 1, status=503, dest="/land/e", base="https://h.example/e/")]
    landed = [landed_row("a.txt"), landed_row("k.txt", dest="/land/e")]
    p, l_, r = frames(spark, pages, landed, [])
    rows = {(x.dest, x.name, x.action, x.status, x.error) for x in mirror.mirror_plan(p, l_, r).collect()}
    assert rows == {("/land/d", "a.txt", "delete", "refused", None),
                    ("/land/e", None, "error", "failed", "503")}
    state = {(x.dest, x.name) for x in mirror.state_after(mirror.mirror_plan(p, l_, r), l_).collect()}
    assert state == {("/land/d", "a.txt"), ("/land/e", "k.txt")}


def replay_by_folding(pages, landed, remote):
    """Brute-force fold: apply each good page in time order, one by one."""
    import re
    state = {}
    for _, dest, name, _, _, _ in landed:
        state.setdefault(dest, {})[name] = None
    for pid, base, dest, at, status, html in sorted(pages, key=lambda p: (p[3], p[0])):
        if status != 200:
            continue
        names = set(re.findall(r'href="([^"]+)"', html))
        present = state.setdefault(dest, {})
        if names:
            for n in [n for n in present if n not in names]:
                del present[n]
        for n in names:
            if n in present:
                continue
            fetches = [f for f in remote if f[0] == base + n and f[1] <= at]
            if fetches:
                last = sorted(fetches, key=lambda f: (f[1], -f[2]))[-1]
                if last[2] == 200:
                    present[n] = at
    return {(d, n, a) for d, names in state.items() for n, a in names.items()}


def test_replay_matches_fold_on_random_histories(spark):
    rng = random.Random(7)
    for trial in range(6):
        pool = [f"f{i}.txt" for i in range(6)]
        pages = [page(i, rng.sample(pool, rng.randint(0, 4)), rng.randint(0, 30),
                      rng.choice([200, 200, 200, 503])) for i in range(1, 12)]
        landed = [landed_row(n) for n in rng.sample(pool, 3)]
        remote = [fetch(rng.choice(pool), rng.randint(0, 30), rng.choice([200, 200, 404]))
                  for _ in range(15)]
        p, l_, r = frames(spark, pages, landed, remote)
        got = {tuple(x) for x in mirror.replay_history(p, l_, r).collect()}
        assert got == replay_by_folding(pages, landed, remote), trial


def test_replay_in_rounds_equals_single_pass(spark, tmp_dir):
    rng = random.Random(11)
    pool = [f"f{i}.txt" for i in range(5)]
    pages = [page(i, rng.sample(pool, rng.randint(0, 3)), rng.randint(0, 40),
                  rng.choice([200, 200, 503])) for i in range(1, 20)]
    landed = [landed_row(n) for n in rng.sample(pool, 2)]
    remote = [fetch(rng.choice(pool), rng.randint(0, 40), rng.choice([200, 404])) for _ in range(12)]
    p, l_, r = frames(spark, pages, landed, remote)
    want = {tuple(x) for x in mirror.replay_history(p, l_, r).collect()}
    state_dir = os.path.join(tmp_dir, "state")
    got = {tuple(x) for x in mirror.replay_in_rounds(spark, p, l_, r, state_dir, 3).collect()}
    assert got == want == replay_by_folding(pages, landed, remote)
    # A stop after some rounds: drop the last round's marker and resume.
    rounds = sorted(d for d in os.listdir(state_dir) if d.startswith("round="))
    os.remove(os.path.join(state_dir, rounds[-1], "_SUCCESS"))
    again = {tuple(x) for x in mirror.replay_in_rounds(spark, p, l_, r, state_dir, 3).collect()}
    assert again == want


def test_long_histories_take_few_rounds(spark, tmp_dir):
    rng = random.Random(3)
    pool = [f"f{i}.txt" for i in range(5)]
    pages = [page(i, rng.sample(pool, rng.randint(1, 4)), i // 9) for i in range(1, 400)]
    landed, remote = [landed_row(pool[0])], [fetch(n, rng.randint(0, 40), rng.choice([200, 404])) for n in pool * 3]
    got = mirror.replay_in_rounds(spark, *frames(spark, pages, landed, remote), tmp_dir).collect()
    assert {tuple(x) for x in got} == replay_by_folding(pages, landed, remote)
    assert len([d for d in os.listdir(tmp_dir) if d.startswith("round=")]) == mirror.MOST_ROUNDS


def fold_tables(spark, root):
    """The fold over the real tables, with names from the library's extractor."""
    pages = spark.read.parquet(f"{root}/listing_pages.parquet").collect()
    names = {}
    for r in mirror.listing_names(spark.read.parquet(f"{root}/listing_pages.parquet")).collect():
        names.setdefault(r.page_id, set()).add(r.name)
    remote = [(r.url, r.fetched_at, r.http_status)
              for r in spark.read.parquet(f"{root}/remote_files.parquet").collect()]
    by_url = {}
    for f in remote:
        by_url.setdefault(f[0], []).append(f)
    state = {}
    for r in spark.read.parquet(f"{root}/landed_files.parquet").collect():
        state.setdefault(r.dest, {})[r.name] = None
    for pg in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        if pg.http_status != 200:
            continue
        listed = names.get(pg.page_id, set())
        present = state.setdefault(pg.dest, {})
        if listed:
            for n in [n for n in present if n not in listed]:
                del present[n]
        for n in listed:
            if n in present:
                continue
            fs = [f for f in by_url.get(pg.base_url + n, []) if f[1] <= pg.fetched_at]
            if fs and sorted(fs, key=lambda f: (f[1], -f[2]))[-1][2] == 200:
                present[n] = pg.fetched_at
    return {(d, n, a) for d, ns in state.items() for n, a in ns.items()}


def test_replay_matches_fold_on_tables(spark, sf01):
    from tests.conftest import data_dir
    for root in (sf01, f"{data_dir()}/odd"):
        got = {tuple(x) for x in mirror.replay_sync_history_job(spark, root).collect()}
        assert got == fold_tables(spark, root)
