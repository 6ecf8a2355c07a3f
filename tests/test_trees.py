from linkfold.operators import trees
from linkfold.plans.scratch import materialize
from linkfold.sources.tables import create_local_table
from tests.graphs import rows_by_key


def test_shallow_pairs_skip_ancestor_lookups_for_deep_branch(
    spark, edge_table, monkeypatch
):
    original_lookup_ends = trees.lookup_ends
    row_counts = []

    def spy_lookup_ends(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_lookup_ends(df, *args, **kwargs)

    monkeypatch.setattr(trees, "lookup_ends", spy_lookup_ends)
    nodes = [(0, None, 0), *((n, 0, 1) for n in range(100, 301))]
    nodes += [(sign * n, sign * (n - 1), n) for n in range(1, 7) for sign in (1, -1)]
    tree_df = materialize(
        create_local_table(spark, nodes, "node bigint, parent bigint, hops int")
    )
    rows = [(-6, 4, 6, 4, 0), *((n, n + 1, 1, 1, n) for n in range(100, 300))]
    pairs_df = edge_table(rows, "src_hops int, dst_hops int, number int")
    paths = rows_by_key(trees.Forest(tree_df).paths(pairs_df, "number"))
    assert paths == {0: list(range(-6, 5))} | {
        n: [n, 0, n + 1] for n in range(100, 300)
    }
    assert max(row_counts) == 1
