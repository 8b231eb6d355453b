import datetime as dt
import itertools

from tollgate.operators import graph

# Made-up batches sharing ids: a chain, a hub id held by many batches, and
# loose batches that share nothing.
def _rows():
    rows = []
    t0 = dt.datetime(2026, 3, 1)
    def add(batch, minute, ids):
        for i in ids:
            rows.append((batch, t0 + dt.timedelta(minutes=minute), i))
    add("a", 1, ["x1", "x2"])
    add("b", 2, ["x2", "x3"])
    add("c", 3, ["x3"])
    add("d", 4, ["x4", None])
    for k in range(40):
        add(f"h{k:02d}", 10 + k, ["HUB", f"own{k}"])
    add("h05b", 60, ["own5"])
    add("z", 5, ["x1", "zz"])
    return rows


def _brute(rows):
    holders = {}
    for b, _, i in rows:
        if i is not None:
            holders.setdefault(i, set()).add(b)
    nb = {}
    for bs in holders.values():
        for p, q in itertools.permutations(bs, 2):
            nb.setdefault(p, set()).add(q)
    comp = {b: b for b in nb}
    changed = True
    while changed:
        changed = False
        for b in nb:
            m = min([comp[b]] + [comp[n] for n in nb[b]])
            if m < comp[b]:
                comp[b] = m
                changed = True
    return nb, comp


def test_components_and_degree_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "batch_id string, received_at timestamp, transaction_id string")
    got = {r["batch_id"]: r for r in graph.conflict_components(df).collect()}
    nb, comp = _brute(rows)
    assert set(got) == set(nb)
    for b in nb:
        assert got[b]["degree"] == len(nb[b])
        assert got[b]["component"] == comp[b]
        assert got[b]["component_batches"] == sum(1 for x in comp if comp[x] == comp[b])


def test_greedy_load_order_matches_sequential_application(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "batch_id string, received_at timestamp, transaction_id string")
    got = {r["batch_id"]: r for r in graph.greedy_load_order(df).collect()}
    order = sorted({(t, b) for b, t, _ in rows})
    ids = {}
    for b, _, i in rows:
        if i is not None:
            ids.setdefault(b, set()).add(i)
    taken, seq, expect = {}, 0, {}
    for _, b in order:
        clash = [taken[i] for i in ids.get(b, ()) if i in taken]
        if clash:
            expect[b] = (False, None)
        else:
            seq += 1
            expect[b] = (True, seq)
            for i in ids.get(b, ()):
                taken.setdefault(i, b)
    pos = {b: k for k, (_, b) in enumerate(order)}
    for b, (loaded, s) in expect.items():
        assert got[b]["loaded"] == loaded
        assert got[b]["load_seq"] == s
        if not loaded:
            first = min((taken[i] for i in ids[b] if i in taken), key=lambda x: pos[x])
            loaded_sharing = [x for x in expect if expect[x][0] and ids.get(x, set()) & ids[b]]
            assert got[b]["blocked_by"] == min(loaded_sharing, key=lambda x: pos[x])
            assert first in loaded_sharing


def test_neighbours_of_a_batch_delivered_many_times(spark):
    from tollgate.operators.graph import neighbour_counts, shared_pairs

    rows = spark.range(40 * 5000).selectExpr("string(id % 40) AS batch_id", "string(id div 40) AS transaction_id")
    rows = rows.union(spark.createDataFrame([("x", "7"), ("x", "x1"), ("y", "x1"), ("z", "z1")], rows.schema))
    got = dict(map(tuple, neighbour_counts(shared_pairs(rows)).collect()))
    assert got == {**{str(k): 40 for k in range(40)}, "x": 41, "y": 1}
