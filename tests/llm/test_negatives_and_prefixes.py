"""Hard negatives and conversation prefixes on small made-up rows, odd ones included."""

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import negatives, prefixes


def test_matrix_products_are_exact():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (17, 33, 40), (64, 64, 65), (3, 100, 200)):
        a = rng.integers(-2**24, 2**24, shape[:2])
        b = rng.integers(-2**24, 2**24, shape[1:])
        assert (negatives.multiply(a, b) == a @ b).all()


def test_negatives_lie_in_the_window_and_odd_vectors_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.9, 0.0]), (3, 2, [0.9, 0.0]), (4, 2, [0.2]), (5, 3, [1.0, 0.0]),
            (6, None, [0.9, 0.0]), (7, 2, None), (8, 2, [0.9, None]), (9, 2, [float("nan"), 0.0]), (10, 2, [float("inf"), 0.0]),
            (11, 2, []), (12, 2, [0.6, 3e30])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("x"))
    got = negatives.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["rank"])] == [
        (0, 1, 1, 2, 65536, 256 * 230), (0, 1, 2, 3, 65536, 256 * 230), (0, 1, 3, 12, 65536, 256 * 153)]
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).collect() == []


def test_long_lists_are_ranked_like_short_ones(spark):
    order = np.random.default_rng(2).permutation(3000).tolist()
    links = spark.createDataFrame([(a, b, 1) for a, b in zip(order, order[1:] + [None])], "id long, next long, steps long").checkpoint()
    want = {i: 3000 - place for place, i in enumerate(order)}
    for short in (5000, 50):
        assert {r.id: r.left for r in prefixes.list_ranks(links, short).collect()} == want


def test_prefix_tree_of_made_up_turns(spark):
    rows = [(1, 0, "user", "hé"), (1, 1, "bot", "yes"), (2, 0, "user", "hé"), (2, 1, "bot", "no"), (3, None, "user", "hé"),
            (4, 0, None, None), (None, 0, "user", "lost"), (5, 0, "user", "hé"), (5, 0, "user", "hé")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1))
    nodes, ends = prefixes.prefix_tree(turns, spark.createDataFrame([(9,)], "conv_id long"))
    got = sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect())
    assert got == [(0, 1, None, 6, 2, 4, 9), (1, 1, 1, 4, 3, 3, 9), (1, 4, 1, 1, 0, 1, 0), (2, 1, 1, 1, 0, 1, 0),
                   (2, 2, 1, 1, 0, 1, 0), (2, 5, 1, 1, 0, 1, 0)]
    assert sorted(r.conv_id for r in ends.where("node = 'root'").collect()) == [9]
    assert prefixes.prefix_tree(turns.limit(0))[0].count() == 0
