"""Find similar accounts by exact Jaccard similarity of their follower sets.

A user who follows n accounts generates O(n^2) account pairs. Pairs are enumerated for regular followers
only. Mass (high out-degree) followers are encoded as a bitmask per account, and pairs that share only
mass followers are pruned using a lower bound on each account's top-k similarity.

The number of comparisons, though not of rows, is still quadratic in the worst case: many accounts of
similar size whose followers are nearly all mass followers and whose masks are about equally dissimilar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import out_degrees
from kithspark.plans.ordering import number_rows, top_overall, top_per_key
from kithspark.plans.scratch import (
    checkpoint,
    materialize,
    materialize_all,
    save_with_metrics,
)
from kithspark.plans.skew import fan_out_join, skew_join

# Mass followers have an out-degree above this threshold. Those with the highest each get one bitmask bit.
MASS_FOLLOWEES = 200
MAX_MASS_FOLLOWERS = 1024
# Block size for comparing accounts with adjacent masks, which gives each a similarity lower bound.
TRIAL_BLOCK = 64
# Accounts are bucketed by follower count on a log scale, with this many buckets per doubling.
TIERS_PER_DOUBLING = 2

_PAIR = ["user_id", "similar_id", "shared", "sizes"]


def _common_bits_sql(left: str, right: str, n_words: int) -> str:
    return f"(0L{''.join(f' + bit_count({left}[{i}] & {right}[{i}])' for i in range(n_words))})"


def _rename_as_similar(accounts: DataFrame) -> DataFrame:
    column_mapping = {
        "user_id": "similar_id",
        "size": "similar_size",
        "mask": "similar_mask",
    }
    return accounts.withColumnsRenamed(column_mapping)


def _top_similar_pairs(pairs: DataFrame, key: str | list[str], top: int) -> DataFrame:
    scored = pairs.withColumn("similarity", F.expr("shared / (sizes - shared)"))
    return top_per_key(scored, key, [F.desc("similarity"), "similar_id"], top)


def _overlaps_from_edges(
    edges: DataFrame, accounts: DataFrame, n_words: int
) -> DataFrame:
    """Return account pairs with a common follower in ``edges``; ``shared`` also counts mass followers."""
    enriched_edges = materialize(
        skew_join(
            edges.selectExpr("follower", "followee AS user_id"), accounts, "user_id"
        )
    )
    return (
        fan_out_join(enriched_edges, _rename_as_similar(enriched_edges), "follower")
        .filter("user_id < similar_id")
        .groupBy("user_id", "similar_id")
        .agg(
            F.expr(
                f"count(*) + max({_common_bits_sql('mask', 'similar_mask', n_words)}) AS shared"
            ),
            F.expr("max(size + similar_size) AS sizes"),
        )
        .selectExpr(
            "stack(2, user_id, similar_id, similar_id, user_id)", "shared", "sizes"
        )
        .toDF(*_PAIR)
    )


def _adjacent_mask_pairs(masked_accounts: DataFrame, n_words: int) -> DataFrame:
    """Sort accounts by mask, pair them within fixed-size blocks, and count their shared mass followers."""
    numbered = number_rows(
        masked_accounts.withColumn("everyone", F.lit(0)),
        "everyone",
        ["mask", "size", "user_id"],
    )
    shared_sql = _common_bits_sql("own.mask", "other.mask", n_words)
    return (
        numbered.groupBy(F.expr(f"pos div {TRIAL_BLOCK}"))
        .agg(F.collect_list(F.struct(*masked_accounts.columns)).alias("block"))
        .selectExpr("block", "explode(block) AS own")
        .selectExpr("own", "explode(block) AS other")
        .filter("own.user_id != other.user_id")
        .selectExpr("own.user_id", "other.user_id", shared_sql, "own.size + other.size")
        .toDF(*_PAIR)
    )


def _explode_mask_bits(df: DataFrame, mask: str, n_words: int) -> DataFrame:
    """Explode a bitmask into one row per set ``bit``.

    ``above`` is the mask restricted to higher bits, and ``left`` counts the set bits at or below ``bit``.
    Higher bits represent rarer followers. At the highest bit two masks have in common, ``left`` is an
    upper bound on their overlap.
    """
    higher_bits_sql = "CASE WHEN i < bit div 64 THEN 0 WHEN i = bit div 64 THEN shiftleft(-2L, bit % 64) ELSE -1 END"
    return (
        df.withColumn("bit", F.expr(f"explode(sequence(0, {64 * n_words - 1}))"))
        .filter(f"bit_get({mask}[bit div 64], bit % 64) = 1")
        .withColumn(
            "above", F.expr(f"transform({mask}, (word, i) -> word & {higher_bits_sql})")
        )
        .withColumn(
            "left",
            F.expr(
                f"{_common_bits_sql(mask, mask, n_words)} - {_common_bits_sql('above', 'above', n_words)}"
            ),
        )
    )


def _tier(size: str) -> str:
    return f"floor(log2(greatest({size}, 1)) * {TIERS_PER_DOUBLING})"


def _contenders(
    classes: DataFrame, others: DataFrame, n_words: int, greatest_size: int
) -> DataFrame:
    """Match each (``mask``, ``size``) class to the ``others`` that meet its similarity threshold, ``bar``.

    Only mass followers count toward the overlap, and each pair is kept only at its highest common bit.
    Prefix and length filtering limit the join: few bits have enough set bits below them to meet the
    threshold, and then only against accounts in a narrow size range.
    """
    max_size_sql = f"least(nvl(try_divide(left, bar) - size + left, {greatest_size}), {greatest_size})"
    probes = (
        _explode_mask_bits(classes, "mask", n_words)
        .filter("left >= bar * size")
        .withColumn(
            "tier",
            F.expr(f"explode(sequence({_tier('bar * size')}, {_tier(max_size_sql)}))"),
        )
    )
    postings = _explode_mask_bits(others, "similar_mask", n_words).selectExpr(
        *others.columns, "bit", f"{_tier('similar_size')} AS tier"
    )
    select_exprs = "* EXCEPT (bit, tier)", "struct(bit, tier) AS key"
    return (
        fan_out_join(
            *materialize_all(
                probes.selectExpr(*select_exprs), postings.selectExpr(*select_exprs)
            ),
            "key",
        )
        .filter(f"{_common_bits_sql('above', 'similar_mask', n_words)} = 0")
        .withColumn("shared", F.expr(_common_bits_sql("mask", "similar_mask", n_words)))
        .filter("shared >= bar * (size + similar_size - shared)")
        .selectExpr(
            "mask", "size", "similar_id", "shared", "size + similar_size AS sizes"
        )
    )


def _overlaps_from_masks(
    accounts: DataFrame, top_pairs: DataFrame, n_words: int, min_shared: int, top: int
) -> DataFrame:
    """Return the pairs that could rank in the top k on mass followers alone, given the current ``top_pairs``.

    Accounts with the same mask and size are probed as one equivalence class. For each mask, only the
    accounts with the fewest followers can be another account's top match.
    """
    meets_min_shared = F.col("shared") >= min_shared
    masked_accounts = accounts.filter(
        f"{_common_bits_sql('mask', 'mask', n_words)} >= {min_shared}"
    )
    seed_pairs = top_pairs.unionByName(
        _top_similar_pairs(
            _adjacent_mask_pairs(masked_accounts, n_words).filter(meets_min_shared),
            "user_id",
            top,
        )
    )
    thresholds = (
        seed_pairs.filter(F.col("pos") == top)
        .groupBy("user_id")
        .agg(F.max("similarity").alias("bar"))
    )
    # Lower the threshold by an epsilon so that floating-point rounding cannot drop ties.
    class_threshold = F.expr("min(nvl(bar, 0)) * (1 - 1e-9) AS bar")
    classes = (
        masked_accounts.join(thresholds, "user_id", "left")
        .groupBy("mask", "size")
        .agg(class_threshold)
    )
    smallest = top_per_key(
        _rename_as_similar(masked_accounts),
        "similar_mask",
        ["similar_size", "similar_id"],
        top + 1,
    )
    smallest, metrics = save_with_metrics(
        materialize, smallest.drop("pos"), size=F.expr("nvl(max(similar_size), 1)")
    )
    candidates = _contenders(classes, smallest, n_words, metrics["size"]).filter(
        meets_min_shared
    )
    nearest = _top_similar_pairs(candidates, ["mask", "size"], top + 1)
    return (
        skew_join(masked_accounts, nearest, ["mask", "size"])
        .filter("user_id != similar_id")
        .select(_PAIR)
    )


def find_similar_accounts(
    edges: DataFrame, top: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each account's most similar accounts as ``pos``, ``similar_id``, ``shared``, ``similarity``.

    ``edges`` must be deduplicated and materialized. All followers are counted, so the result is exact.
    """
    high_degree_users = out_degrees(edges).filter(F.col("followees") > MASS_FOLLOWEES)
    mass_followers = top_overall(
        high_degree_users, [F.desc("followees"), "user_id"], MAX_MASS_FOLLOWERS
    )
    mass_followers = mass_followers.selectExpr(
        "user_id AS follower", "int(pos - 1) AS bit"
    )
    mass_followers, metrics = save_with_metrics(
        checkpoint, mass_followers, n=F.count("*")
    )
    n_words = -(-metrics["n"] // 64)
    word_exprs = (
        f"bit_or(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0))"
        for i in range(n_words)
    )
    edges = edges.join(F.broadcast(mass_followers), "follower", "left")
    accounts = materialize(
        edges.groupBy(F.col("followee").alias("user_id"))
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.expr, word_exprs)).cast("array<long>").alias("mask"),
        )
        .filter(F.col("size") >= min_shared)
    )

    pairs = _overlaps_from_edges(edges.filter("bit IS NULL"), accounts, n_words)
    top_pairs = _top_similar_pairs(
        pairs.filter(F.col("shared") >= min_shared), "user_id", top
    )
    if metrics["n"] >= min_shared:
        top_pairs = materialize(top_pairs)
        pairs = top_pairs.select(_PAIR).union(
            _overlaps_from_masks(accounts, top_pairs, n_words, min_shared, top)
        )
        pairs = pairs.groupBy("user_id", "similar_id", "sizes").agg(
            F.max("shared").alias("shared")
        )
        top_pairs = _top_similar_pairs(pairs, "user_id", top)
    return top_pairs.select("user_id", "pos", "similar_id", "shared", "similarity")
