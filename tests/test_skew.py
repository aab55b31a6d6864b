"""One key holding a third of all rows: results equal a brute-force replay."""

import random

from helpers import day, kv_runs, values
from stratum.functions.columns import SENTINEL
from stratum.operators.history import change_log_history, scd2_replay
from stratum.operators.incremental import replay_upsert


def make_runs(seed=7, runs=6, per_run=60):
    rng = random.Random(seed)
    out = []
    for r in range(runs):
        rows = []
        for i in range(per_run):
            key = 1 if i % 3 == 0 else rng.randint(2, 40)
            cursor = rng.choice([None] + list(range(r * 5, r * 5 + 12)))
            rows.append((key, f"v{r}-{i}", cursor))
        out.append(rows)
    return out


def brute_force(runs):
    """Run-by-run upsert and per-run snapshots, in plain Python."""
    table, mark, history = {}, None, {}
    for i, run in enumerate(runs):
        kept = [row for row in run if i == 0 or (row[2] is not None and row[2] > mark)]
        winners = {}
        for k, v, c in kept:
            # newest cursor first (NULL lowest), then the smallest value
            rank = (-(c if c is not None else -1), v)
            if k not in winners or rank < winners[k][0]:
                winners[k] = (rank, (k, v, c))
        winners = {k: row for k, (_, row) in winners.items()}
        for k, row in winners.items():
            table[k] = row
        cursors = [row[2] for row in run if row[2] is not None]
        if cursors:
            mark = max(cursors) if mark is None else max(mark, *cursors)
        for k, (_, v, c) in winners.items():
            versions = history.setdefault(k, [])
            if not versions:
                versions.append([v, c, None])
            elif versions[0][1] is not None and c is not None and c > versions[-1][1]:
                versions[-1][2] = c
                versions.append([v, c, None])
    flat = sorted(
        (k, v, day(c), day(t) if t is not None else SENTINEL)
        for k, vs in history.items()
        for v, c, t in vs
    )
    return sorted(table.values()), flat


def test_hot_key_upsert_and_history(spark):
    runs = make_runs()
    expected_table, expected_history = brute_force(runs)
    landed = kv_runs(spark, runs)
    table = values(replay_upsert(landed, "k"), "k", "v", "updated_timestamp")
    assert table == sorted((k, v, day(c)) for k, v, c in expected_table)
    history = values(scd2_replay(landed, "k"), "k", "v", "valid_from", "valid_to")
    assert history == expected_history


def test_hot_key_change_log(spark):
    runs = make_runs(seed=11)
    landed = kv_runs(spark, runs)
    latest = {}
    for i, run in enumerate(runs):
        for k, v, c in run:
            if c is None:
                continue
            # latest sync wins; within one sync the smallest value
            rank = (-i, v)
            if (k, c) not in latest or rank < latest[(k, c)][0]:
                latest[(k, c)] = (rank, v)
    per_key = {}
    for (k, c), (_, v) in latest.items():
        per_key.setdefault(k, []).append((c, v))
    expected = []
    for k, states in per_key.items():
        states.sort()
        for j, (c, v) in enumerate(states):
            nxt = day(states[j + 1][0]) if j + 1 < len(states) else SENTINEL
            expected.append((k, v, day(c), nxt))
    got = values(change_log_history(landed, "k"), "k", "v", "valid_from", "valid_to")
    assert got == sorted(expected)
