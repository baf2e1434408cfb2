"""Multi-hop reachability and auditing for forwarding rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import NO_TARGET_PREDICATE, target_uri
from queueframe.messages import IS_TEXT, select_message_metadata
from queueframe.plans.unions import union_all
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize, materialize_counted

RULE_APPLIES = "rule_type IS NULL OR rule_type = jms_type"


def build_forwarding_rules(routes: DataFrame) -> DataFrame:
    """Return non-overlapping rules as `queue`, `rule_type` and `target`, each with its source `route_id`.

    At most one rule forwards a message to a given target, so joining with the rules needs no
    deduplication afterwards. A null `rule_type` matches any type.
    """
    rules = (
        _as_rules(routes)
        .groupBy("queue", "rule_type", "target")
        .agg(F.min("route_id").alias("route_id"))
    )
    wildcard_rules = rules.filter("rule_type IS NULL")
    return wildcard_rules.unionByName(
        rules.join(
            wildcard_rules.select("queue", "target"), ["queue", "target"], "left_anti"
        )
    )


def reachable_destinations(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each `destination` a text message can reach, excluding its own, with the minimum `hops`.

    The search runs once per (queue, type) pair that the rules distinguish, not per message.
    """
    rules = materialize(build_forwarding_rules(routes))
    typed_messages = _with_known_type(messages, rules)
    reachability = _breadth_first_search(
        typed_messages.selectExpr("queue AS origin", "known_type AS jms_type"), rules
    ).filter("hops > 0")
    deliveries = typed_messages.join(
        reachability, F.expr("queue = origin AND known_type <=> jms_type")
    )
    return deliveries.select("message_id", "destination", "hops")


def audit_routes(routes: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each route with its `target`, the count of matching text `messages`, and three warning flags.

    `no_target`: the route falls back to the default topic.
    `redundant`: other routes already forward everything it does.
    `on_ring`: the route is part of a cycle that would forward messages of its type indefinitely.
    """
    declared_rules = _as_rules(routes)
    effective_rules = materialize(build_forwarding_rules(routes))
    message_counts = (
        _with_known_type(messages, declared_rules)
        .groupBy("queue", F.expr("known_type AS jms_type"))
        .count()
    )
    match_counts = (
        declared_rules.join(message_counts, "queue")
        .filter(RULE_APPLIES)
        .groupBy("route_id")
        .agg(F.expr("sum(count) AS sent"))
    )
    reachability = _breadth_first_search(
        declared_rules.selectExpr("target AS origin", "rule_type AS jms_type"),
        effective_rules,
    )
    forms_cycle = F.expr(
        "origin = target AND jms_type <=> rule_type AND destination = queue"
    )
    return (
        declared_rules.join(match_counts, "route_id", "left")
        .join(
            effective_rules.selectExpr("route_id", "true AS needed"), "route_id", "left"
        )
        .join(reachability, forms_cycle, "left")
        .selectExpr(
            "route_id",
            "target",
            "coalesce(sent, 0) AS messages",
            "no_target",
            "needed IS NULL AS redundant",
            "hops IS NOT NULL AS on_ring",
        )
    )


def relay_chain_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every destination that each message can reach through the `routes` table."""
    return reachable_destinations(
        read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "routes")
    )


def route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which forwarding rules are unused, redundant, missing a target, or part of a cycle."""
    return audit_routes(
        read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "messages")
    )


def _as_rules(routes: DataFrame) -> DataFrame:
    return routes.select(
        "route_id",
        F.col("from_queue").alias("queue"),
        F.col("jms_type").alias("rule_type"),
        target_uri().alias("target"),
        F.expr(NO_TARGET_PREDICATE).alias("no_target"),
    )


def _with_known_type(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return text messages on queues that have rules, with `known_type`: their type if any rule uses it, else null."""
    routed_messages = messages.filter(IS_TEXT).join(rules, "queue", "left_semi")
    rule_types = rules.selectExpr("rule_type AS known_type").distinct()
    return select_message_metadata(
        routed_messages.join(rule_types, F.expr("jms_type = known_type"), "left"),
        "queue",
        "known_type",
    )


def _breadth_first_search(start_nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Run a breadth-first search from all (`origin`, `jms_type`) pairs at once, until no new destination is found."""
    initial_level = start_nodes.distinct().selectExpr(
        "origin", "jms_type", "origin AS destination", "0 AS hops"
    )
    levels = [materialize(initial_level)]
    while True:
        frontier = levels[-1].withColumnRenamed("destination", "queue")
        neighbors = (
            frontier.join(rules, "queue")
            .filter(RULE_APPLIES)
            .select("origin", "jms_type", "target")
        )
        visited = union_all(levels)
        unvisited = neighbors.subtract(visited.drop("hops")).selectExpr(
            "origin", "jms_type", "target AS destination", f"{len(levels)} AS hops"
        )
        next_level, row_count = materialize_counted(unvisited)
        if not row_count:
            return visited
        levels.append(next_level)
