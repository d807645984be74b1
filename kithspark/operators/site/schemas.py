"""Schema inference for JSON documents: every observed path and type, at any nesting depth."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.sources.documents import as_array, as_object, scalar_type

# Nesting levels traversed per pass. Only deeper documents are materialized for another pass.
LEVELS_PER_PASS = 4


def _expand_json_level(df: DataFrame) -> DataFrame:
    """Append each ``pending`` node's type and path to ``seen``, then replace the node with its children."""

    def parse_node(node):
        return node.withField("fields", as_object(node["value"])).withField(
            "items", as_array(node["value"])
        )

    def format_entry(node):
        container_type = F.when(node["fields"].isNotNull(), "object").when(
            node["items"].isNotNull(), "array"
        )
        return F.concat(
            container_type.otherwise(scalar_type(node["value"])), node["path"]
        )

    def get_children(node):
        def make_child(value, *path_suffix):
            return F.struct(
                F.concat(node["path"], *path_suffix).alias("path"), value.alias("value")
            )

        fields = F.transform(
            F.map_entries(node["fields"]),
            lambda e: make_child(e["value"], F.lit("."), e["key"]),
        )
        items = F.transform(node["items"], lambda item: make_child(item, F.lit("[]")))
        return F.coalesce(fields, items, F.array())

    return df.withColumn("pending", F.transform("pending", parse_node)).withColumns(
        {
            "seen": F.concat("seen", F.transform("pending", format_entry)),
            "pending": F.flatten(F.transform("pending", get_children)),
        }
    )


def infer_document_schema(documents: DataFrame) -> DataFrame:
    """Compute statistics per ``path`` and ``json_type`` from distinct rows of ``body`` and ``arrived_at``.

    Returns ``n_values``, ``n_posts`` (documents with at least one such value), ``first_seen`` and
    ``last_seen``. The root path is ``$``; object fields append ``.name`` and array items append ``[]``.
    A null body is reported as ``broken`` at the root. Each document is traversed within its own row, so
    only per-path aggregates are shuffled.
    """
    df = documents.selectExpr(
        "arrived_at",
        "CAST(array() AS array<string>) AS seen",
        "array(struct('$' AS path, body AS value)) AS pending",
    )
    pass_results = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            df = _expand_json_level(df)
        # The generator is an optimizer barrier: the traversal runs once, not per downstream filter or column.
        df = df.select(F.inline(F.array(F.struct("*"))))
        # Fully traversed documents emit all entries and their distinct entries; the rest emit a null marker.
        entry_arrays = "if(size(pending) = 0, array(seen, array_distinct(seen)), array(array(NULL)))"
        stats = (
            df.selectExpr(
                "arrived_at", f"posexplode({entry_arrays}) AS (once, entries)"
            )
            .withColumn("entry", F.explode("entries"))
            .groupBy("entry")
            .agg(
                F.expr("sum(1 - once) AS n_values"),
                F.expr("sum(once) AS n_posts"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
        )
        stats, metrics = save_with_metrics(
            materialize, stats, unfinished=F.expr("count_if(entry IS NULL)")
        )
        pass_results.append(stats.filter("entry IS NOT NULL"))
        if not metrics["unfinished"]:
            break
        df = materialize(df.filter("size(pending) > 0"))
    agg_funcs = {
        "n_values": F.sum,
        "n_posts": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
    }
    path_expr = "substr(entry, instr(entry, '$')) AS path"
    type_expr = "substring_index(entry, '$', 1) AS json_type"
    grouped = reduce(DataFrame.union, pass_results).groupBy(
        F.expr(path_expr), F.expr(type_expr)
    )
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
