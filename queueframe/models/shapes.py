"""Cluster message bodies by structure to discover undocumented formats and faulty producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.json_body import looks_like_json_object, with_json_object
from queueframe.messages import IS_TEXT, deduplicate_messages
from queueframe.plans.chains import find_chain_roots
from queueframe.plans.extremes import greatest_per_key
from queueframe.plans.lookups import LookupTable
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize

MIN_SIMILARITY = 0.5
BANDS = 12
HASHES_PER_BAND = 2

# Masks are applied in order. JSON field, XML tag and attribute names are preserved; other words become
# `a` and numbers become `9`. Runs of masked values, such as sentences and ids, then collapse to one `a`.
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}\p{So}_]"
_VALUE_PATTERN = rf"(?<!{_WORD_CHAR_PATTERN})[a9](?!{_WORD_CHAR_PATTERN})"
_MASKS = (
    (
        rf'(?<!{_WORD_CHAR_PATTERN})(?<!<)(?<!</)(?![0-9]++(?!{_WORD_CHAR_PATTERN})){_WORD_CHAR_PATTERN}++(?!"\s*+:|=)',
        "a",
    ),
    (rf"(?<!{_WORD_CHAR_PATTERN})-?[0-9]++(\.[0-9]++)?+(?!{_WORD_CHAR_PATTERN})", "9"),
    (rf"{_VALUE_PATTERN}(?:[\s.:@/-]++{_VALUE_PATTERN})++", "a"),
    (rf"(?<!{_WORD_CHAR_PATTERN})\s++|\s++(?!{_WORD_CHAR_PATTERN})", ""),
)
# Exclude quotes so that field names carry more weight than the punctuation common to all JSON.
_TOKEN_PATTERN = rf'{_WORD_CHAR_PATTERN}++|[^\s"]'
_UNCLOSED_MARKUP = (
    r"content RLIKE '^\\s*<' AND NOT content RLIKE '(</[^<>]+|/)>\\s*\\z'"
)


def skeleton() -> Column:
    """Return the full body with its values masked, such as `{"id":9,"name":"a"}` or `[9,a,9,a]`."""
    masked = F.coalesce("content", F.lit(""))
    for pattern, replacement in _MASKS:
        masked = F.regexp_replace(masked, pattern, replacement)
    return masked


def filter_untyped_or_malformed(messages: DataFrame) -> DataFrame:
    """Return untyped or malformed text messages, flagging invalid JSON and unclosed XML as `broken`."""
    parsed = with_json_object(deduplicate_messages(messages.filter(IS_TEXT)))
    is_malformed = F.expr(
        f"coalesce(({looks_like_json_object()} AND body IS NULL) OR ({_UNCLOSED_MARKUP}), false)"
    )
    return (
        parsed.withColumn("broken", is_malformed)
        .drop("body")
        .filter("broken OR coalesce(jms_type, '') = ''")
    )


def cluster_shapes(shapes: DataFrame) -> DataFrame:
    """Assign a `cluster_id` to each `shape_id` based on its `skeleton` and `messages` count.

    Each shape is a set of token bigrams. MinHash LSH buckets similar sets, and each is compared only with
    the bucket's leader (its most frequent shape) to avoid all-pairs comparison. A shape links to the most
    frequent leader that meets the Jaccard similarity threshold, and links are followed to the cluster root.
    """
    tokens = F.concat(
        F.array(F.lit("^")),
        F.regexp_extract_all("skeleton", F.lit(_TOKEN_PATTERN), 0),
        F.array(F.lit("$")),
    )
    bigrams = "array_distinct(transform(slice(tokens, 2, size(tokens)), (token, at) -> xxhash64(tokens[at], token)))"
    bigram_sets = materialize(
        shapes.withColumn("tokens", tokens).selectExpr(
            "shape_id", "messages", f"{bigrams} AS pairs"
        )
    )
    buckets = bigram_sets.withColumn(
        "bucket", F.explode(F.array(*map(_band_hash, range(BANDS))))
    )
    leaders = greatest_per_key(
        buckets, ["bucket"], ["messages", "shape_id"]
    ).selectExpr(
        "bucket",
        "shape_id AS leader_id",
        "messages AS leader_messages",
        "pairs AS leader_pairs",
    )
    is_similar = f"size(array_intersect(pairs, leader_pairs)) >= {MIN_SIMILARITY} * size(array_union(pairs, leader_pairs))"
    links = (
        LookupTable(materialize(leaders), "bucket")
        .join(buckets, "shape_id")
        .groupBy("shape_id")
        .agg(
            F.expr(
                f"max(IF({is_similar}, struct(leader_messages, leader_id), NULL)).leader_id AS leader_id"
            )
        )
    )
    return find_chain_roots(links, "shape_id", "leader_id").selectExpr(
        "shape_id", "root_id AS cluster_id"
    )


def shape_clusters(messages: DataFrame) -> DataFrame:
    """Return one row per cluster with its most frequent `pattern`, size, top queue, top producer and an example."""
    producer = r"regexp_replace(message_id, ':[0-9]+$', '') AS producer"
    skeletons = (
        filter_untyped_or_malformed(messages)
        .withColumn("skeleton", skeleton())
        .selectExpr("message_id", "queue", producer, "broken", "skeleton")
    )
    skeleton_counts = skeletons.groupBy("skeleton", "queue", "producer").agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(broken) AS broken"),
        F.expr("min(message_id) AS example_id"),
    )
    shape_counts = materialize(
        skeleton_counts.withColumn("shape_id", F.expr("left(sha2(skeleton, 256), 32)"))
    )
    shapes = shape_counts.groupBy("shape_id", "skeleton").agg(
        F.sum("messages").alias("messages")
    )
    members = materialize(shape_counts.join(cluster_shapes(shapes), "shape_id"))
    clusters = members.groupBy("cluster_id").agg(
        F.expr("max(IF(shape_id = cluster_id, skeleton, NULL)) AS pattern"),
        F.expr("sum(messages) AS messages"),
        F.expr("sum(broken) AS broken"),
        F.expr("count(DISTINCT shape_id) AS shapes"),
        F.expr("min(IF(shape_id = cluster_id, example_id, NULL)) AS example_id"),
    )
    return clusters.join(_top_value_per_cluster(members, "queue"), "cluster_id").join(
        _top_value_per_cluster(members, "producer"), "cluster_id"
    )


def payload_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster untyped and malformed message bodies across all destinations."""
    return shape_clusters(read_table(spark, data_dir, "messages"))


def _band_hash(number: int) -> Column:
    seeds = range(number * HASHES_PER_BAND, (number + 1) * HASHES_PER_BAND)
    min_hashes = ", ".join(
        f"array_min(transform(pairs, pair -> xxhash64(pair, {seed})))" for seed in seeds
    )
    return F.expr(f"xxhash64({number}, {min_hashes})")


def _top_value_per_cluster(members: DataFrame, column: str) -> DataFrame:
    totals = members.groupBy("cluster_id", column).agg(
        F.sum("messages").alias("messages")
    )
    return greatest_per_key(totals, ["cluster_id"], ["messages", column]).selectExpr(
        "cluster_id", f"{column} AS top_{column}"
    )
