"""Detect schema drift and inconsistencies in the stored JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    transform,
    when,
)

from threadlake.functions.flags import true_condition_names
from threadlake.functions.json import members
from threadlake.operators.joins import flag_matches
from threadlake.operators.parsing import compute_once
from threadlake.plans.prepare.payloads import expand_comments, expand_posts
from threadlake.plans.prepare.rules import COMMUNITY_KEY
from threadlake.runtime.scratch import materialize


def profile_payload_keys(
    raw_posts: DataFrame, raw_comments: DataFrame, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Profile the top-level keys of posts, comments and their embedded objects.

    Reports each key's occurrence and null counts, JSON types, and first and last fetch times.
    """
    post_keys_df = _explode_keys(
        expand_posts(raw_posts, also=["json"]),
        "post",
        {"author": "post_author", community_key: "community"},
    )
    comment_keys_df = _explode_keys(
        expand_comments(raw_comments, also=["json"]),
        "comment",
        {"author": "comment_author"},
    )
    return (
        post_keys_df.unionByName(comment_keys_df)
        .groupBy("entity", col("key").alias("key_name"), "type")
        .agg(
            count("*").alias("n"),
            F.min("fetch_at").alias("first"),
            F.max("fetch_at").alias("last"),
        )
        .groupBy("entity", "key_name")
        .agg(
            F.sum("n").alias("occurrences"),
            F.sum(when(isnull("type"), col("n")).otherwise(0)).alias("null_count"),
            array_join(sort_array(collect_list("type")), ",").alias("json_types"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def find_tree_inconsistencies(raw_comments: DataFrame) -> DataFrame:
    """Count the ``nodes`` that violate each consistency ``rule``, per reply tree."""
    keys = ("post_id", "parent_id", "author_id", "created_at", "author.id")
    comments = expand_comments(
        raw_comments, *keys, also=["root_post_id", "enclosing_id"]
    )
    rules = {
        "no_id": isnull("id"),
        "no_post_id": isnull("post_id"),
        "no_time": isnull("created"),
        "other_post": col("post_id") != col("root_post_id"),
        "wrong_parent": isnotnull("enclosing_id")
        & ~equal_null("parent_id", "enclosing_id"),
        "author_mismatch": ~equal_null("author_id", "author.id"),
    }
    checked_df = materialize(
        comments.select("root_id", "id", true_condition_names(rules).alias("broken"))
    )
    duplicate_ids_df = checked_df.groupBy("id").count().filter("count > 1")
    violations = concat(
        "broken", true_condition_names({"repeated_id": col("repeated")})
    )
    return (
        flag_matches(checked_df, duplicate_ids_df, "id", "repeated")
        .select("root_id", explode(violations).alias("rule"))
        .groupBy("root_id", "rule")
        .agg(count("*").alias("nodes"))
    )


def _explode_keys(
    df: DataFrame, entity: str, nested_entities: Mapping[str, str]
) -> DataFrame:
    """Return one row per key of each JSON object and of its ``nested_entities`` objects."""

    def get_nested_members(key: str) -> Column:
        matches = F.filter(
            "own", lambda item: (item["key"] == key) & (item["type"] == "object")
        )
        return flatten(transform(matches, lambda item: members(item["value"])))

    member_arrays = {entity: col("own")} | {
        name: get_nested_members(key) for key, name in nested_entities.items()
    }
    members_by_entity = map_from_arrays(
        lit(list(member_arrays)), array(*member_arrays.values())
    )
    return (
        compute_once(df, "own", members(col("json")))
        .select("fetch_at", explode(members_by_entity).alias("entity", "members"))
        .select("fetch_at", "entity", inline("members"))
    )
