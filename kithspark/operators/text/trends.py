"""Detect trending phrases in posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.functions.values import parse_leading_date
from kithspark.operators.text.phrases import explode_lines, ngrams
from kithspark.plans.ordering import top_per_key
from kithspark.plans.parallel import repartition_by_keys


def find_trending_phrases(post_texts: DataFrame, top: int = 20) -> DataFrame:
    """Return each week's bigrams and trigrams with the largest week-over-week increase in post count.

    ``post_texts`` has one row per ``pid``, with ``posted`` and ``content``. Weeks start on Monday, and
    posts whose ``posted`` does not start with a valid date are dropped.
    """
    day = parse_leading_date(F.col("posted"))
    dated = post_texts.withColumn("week_start", F.date_sub(day, F.weekday(day))).dropna(
        subset="week_start"
    )
    post_keys = ["pid", "week_start"]
    # Partition by post so that each post's phrases can be deduplicated without shuffling them.
    lines = explode_lines(repartition_by_keys(dated, "pid"), "content", post_keys)
    mentions = ngrams(lines, 2, 3, post_keys).select(*post_keys, "phrase")
    weekly = (
        mentions.distinct()
        .groupBy("week_start", "phrase")
        .agg(F.count("*").alias("n_posts"))
    )

    # After aggregation each phrase has one row per week, so frequent phrases do not skew this window.
    window = Window.partitionBy("phrase").orderBy("week_start")
    is_consecutive_week = (
        F.date_diff("week_start", F.lag("week_start").over(window)) == 7
    )
    previous_count = F.when(
        is_consecutive_week, F.lag("n_posts").over(window)
    ).otherwise(0)
    with_previous = weekly.withColumn("previous_posts", previous_count)
    increase = F.col("n_posts") - F.col("previous_posts")
    ranked = top_per_key(
        with_previous.filter(increase > 0),
        "week_start",
        [increase.desc(), "phrase"],
        top,
    )
    return ranked.select("week_start", "pos", "phrase", "n_posts", "previous_posts")
