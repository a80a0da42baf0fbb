import os

import pytest

from riskframe.operators.features_sql import CLEAN_TRANSACTIONS_SQL
from riskframe.plans import report_jobs as RJ
from tests.oracle import duck


def brute_force_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_card = {}
    for user, card in edges:
        find(user)
        by_card.setdefault(card, []).append(user)
    for users in by_card.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for u in members:
                out[u] = (min(members), len(members))
    return out


@pytest.mark.parametrize("sf_name", ["sf0.01", "odd"])
def test_card_link_components_match_union_find(spark, data_root, sf_name):
    sf = os.path.join(data_root, sf_name)
    edges = duck(sf).execute(
        f"SELECT DISTINCT id_user, card_mask_hash FROM ({CLEAN_TRANSACTIONS_SQL}) c "
        "WHERE id_user IS NOT NULL AND card_mask_hash <> 'missing'"
    ).fetchall()
    expected = brute_force_components(edges)
    got = {r.id_user: (r.component_id, r.component_size) for r in RJ.card_link_components(spark, sf).collect()}
    assert got == expected


def test_connected_users_on_built_graph(spark):
    """A 40-user chain, a star around one shared card, a repeated edge and a lone user (made-up ids)."""
    from riskframe.operators.graph import connected_users

    chain = [(u, f"c{u}") for u in range(100, 140)] + [(u + 1, f"c{u}") for u in range(100, 139)]
    star = [(u, "shared") for u in (500, 7, 900, 42)]
    odd = [(7, "shared"), (1000, "alone")]
    edges = spark.createDataFrame(chain + star + odd, "id_user long, card_mask_hash string")
    got = {r.id_user: r.label for r in connected_users(edges).collect()}
    assert all(got[u] == 100 for u in range(100, 140))
    assert all(got[u] == 7 for u in (500, 7, 900, 42))
    assert 1000 not in got


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    """A chain ordered 1, n, n-1, ..., 2 is the slow case of plain label passing (made-up ids)."""
    from riskframe.operators.graph import connected_components

    order = [1, *range(1000, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5000), (None, 3)], "a long, b long")
    rounds = []
    plain = type(edges).isEmpty
    monkeypatch.setattr(type(edges), "isEmpty", lambda df: rounds.append(1) or plain(df))
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(order, 1), 5000: 5000}
    assert len(rounds) < 30


def test_no_edges_give_no_components(spark):
    from riskframe.operators.graph import connected_components

    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
