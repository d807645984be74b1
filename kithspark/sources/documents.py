"""Parse post documents: JSON text that may be truncated or may not be an object.

Each document is parsed once into a variant column, ``body``, and all fields are extracted from it by path.
These functions accept either exported posts or stored posts, which already have a ``body`` column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_parsed_body(posts: DataFrame) -> DataFrame:
    """Parse ``doc`` into a ``body`` column, null unless ``doc`` is exactly one complete JSON object.

    Spark's parser ignores trailing content, so the document is wrapped in an array with its own hash as a
    sentinel: it is complete only if the hash is parsed as the second element. For duplicate keys the last
    value wins. This requires a session config, which is left enabled; without it duplicate keys are an error.
    """
    if "body" in posts.columns:
        return posts
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc_with_hash = F.try_parse_json(
        F.expr("concat('[', doc, ',', xxhash64(doc), ']')")
    )
    is_object = F.col("doc").rlike(r"^\s*\{")
    is_complete = is_object & F.expr(
        "try_variant_get(_pair, '$[1]', 'long') = xxhash64(doc)"
    )
    # Wrap in a generator so the JSON is parsed only once, however many filters and columns use the result.
    parsed_df = posts.withColumn("_pair", F.explode(F.array(doc_with_hash)))
    return parsed_df.withColumn(
        "body", F.when(is_complete, F.expr("variant_get(_pair, '$[0]')"))
    ).drop("_pair")


def field(value: Column, path: str) -> Column:
    """Extract the variant at a path such as ``$.app.kind``, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def as_object(value: Column) -> Column:
    """Cast a variant to a map of variants, or null if it is not an object."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Cast a variant to an array of variants, or null if it is not an array."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, else null. A plain cast would stringify any value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer to long, else null. A plain cast would also accept ``"7"`` and ``7.5``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))


def scalar_type(value: Column) -> Column:
    """Return the JSON type name of a scalar variant, or ``broken`` for a missing body."""
    type_names = F.expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    type_name = F.coalesce(
        F.try_element_at(type_names, F.schema_of_variant(value)), F.lit("number")
    )
    return F.when(value.isNull(), "broken").otherwise(type_name)


def comment_count(body: Column) -> Column:
    """Return the length of a document's ``comments`` array, or 0 if it has none."""
    return F.coalesce(F.array_size(as_array(field(body, "$.comments"))), F.lit(0)).cast(
        "long"
    )


def extract_commenters(body: Column) -> Column:
    """Return the array index (``place``) and integer ``uid``, if any, of each object in ``comments``."""

    def to_commenter(comment: Column, index: Column) -> Column:
        uid = as_integer(field(comment, "$.uid"))
        return F.when(
            as_object(comment).isNotNull(),
            F.struct(index.alias("place"), uid.alias("uid")),
        )

    return F.coalesce(
        F.array_compact(F.transform(as_array(field(body, "$.comments")), to_commenter)),
        F.array(),
    )


def parse_documents(posts: DataFrame) -> DataFrame:
    """Add ``content``, ``image`` and ``n_comments``, plus a ``fault`` for documents that fail to parse."""
    body = F.col("body")
    return with_parsed_body(posts).select(
        *posts.columns,
        as_text(field(body, "$.content")).alias("content"),
        as_text(field(body, "$.image")).alias("image"),
        comment_count(body).alias("n_comments"),
        F.when(body.isNull(), "not_a_json_object").alias("fault"),
    )


def extract_post_texts(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated ``pid``, ``content`` and ``extra_columns`` of posts that have text."""
    return (
        parse_documents(posts)
        .filter("content IS NOT NULL")
        .select("pid", "content", *extra_columns)
        .distinct()
    )


def read_post_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a document store's JSON Lines export into the ``posts`` schema.

    Lines without a parsable ``pid`` are kept with a null ``pid``. ``arrived_at`` is the file modification time.
    """
    return (
        spark.read.text(folder)
        .filter("trim(value) != ''")
        .select(
            F.from_json("value", "pid bigint, uid bigint, timestamp string").alias(
                "fields"
            ),
            F.col("value").alias("doc"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
        )
        .selectExpr(
            "fields.pid",
            "fields.uid",
            "fields.timestamp AS posted",
            "doc",
            "arrived_at",
        )
    )
