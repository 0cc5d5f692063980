"""Identity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.frames import lookup_join, union_all
from ordermill.operators.graphs import connected_components
from ordermill.operators.staging import unpivot_contacts
from ordermill.sources.scratch import materialize

# Below these lengths, values that are one edit apart are more likely to be different values than typos.
MIN_FUZZY_NAME_LENGTH = 5
MIN_FUZZY_CONTACT_LENGTH = 7


def customer_identity_clusters(
    staged_orders: DataFrame, max_customers_per_contact: int = 20
) -> DataFrame:
    """Cluster customers that are linked, directly or transitively, by a shared phone or email.

    A contact used by more than ``max_customers_per_contact`` customers is treated as a placeholder and ignored.
    ``cluster_id`` is the smallest customer id in the cluster.
    """
    orders = staged_orders.filter(col("customer_id").isNotNull())
    customer_contacts = materialize(unpivot_contacts(orders, "customer_id").distinct())
    contact_stats = customer_contacts.groupBy("contact_kind", "contact").agg(
        F.min("customer_id").alias("first_user"), count("*").alias("users")
    )
    shared = contact_stats.filter(col("users").between(2, max_customers_per_contact))
    edges = lookup_join(
        customer_contacts, shared, ["contact_kind", "contact"], "inner"
    ).select("customer_id", "first_user")
    roots = connected_components(edges).toDF("customer_id", "root")

    cluster_sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    customers = (
        orders.select("customer_id").distinct().join(roots, "customer_id", "left")
    )
    clustered = customers.select(
        "customer_id", coalesce("root", "customer_id").alias("cluster_id")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).fillna(
        1, subset=["cluster_size"]
    )


def match_similar_customers(
    staged_orders: DataFrame,
    min_fuzzy_name_length: int = MIN_FUZZY_NAME_LENGTH,
    min_fuzzy_contact_length: int = MIN_FUZZY_CONTACT_LENGTH,
) -> DataFrame:
    """Fuzzy-match accounts whose name and phone or email are each within one typo of an earlier account's.

    Two values match if deleting at most one character from each makes them equal (symmetric delete), which covers
    insertion, deletion, substitution and transposition. Case, punctuation and "Surname, Name" order are ignored.
    No characters are deleted from values below the minimum lengths, so two short names must match exactly. Names
    without letters or digits and phones with fewer than two distinct digits are excluded.

    Each match includes the values it is based on. Accounts with the same name and an identical contact are
    excluded here and handled by :func:`customer_identity_clusters`.

    Blocking avoids pairwise comparison. Accounts that share a deletion variant of both name and contact match by
    definition, and are all linked to the account with the smallest id in their block.
    """
    profiles = materialize(_normalized_profiles(staged_orders))
    contact_keys = materialize(
        _contact_blocking_keys(profiles, min_fuzzy_contact_length)
    )
    blocks = materialize(
        lookup_join(profiles, contact_keys, ["contact_id"], "inner")
        .withColumn(
            "name_key",
            explode(_deletion_variant_hashes("plain_name", min_fuzzy_name_length)),
        )
        .select("account", "name_key", explode("contact_keys").alias("contact_key"))
    )
    earliest_accounts = blocks.groupBy("contact_key", "name_key").agg(
        F.min("account").alias("match")
    )
    links = lookup_join(blocks, earliest_accounts, ["contact_key", "name_key"]).select(
        "account", "match"
    )
    matches = links.filter(
        col("account.customer_id") != col("match.customer_id")
    ).distinct()
    profile_lookup = profiles.select("account", struct("*"))
    matches = lookup_join(matches, profile_lookup.toDF("account", "own"), ["account"])
    return _select_best_match(
        lookup_join(matches, profile_lookup.toDF("match", "other"), ["match"])
    )


def _normalized_profiles(staged_orders: DataFrame) -> DataFrame:
    """Return each customer's distinct name and contact combinations, normalized for matching."""
    contacts = unpivot_contacts(
        staged_orders.filter(col("customer_id").isNotNull()),
        "customer_id",
        "customer_name",
    )
    given_name_first = regexp_replace("customer_name", r"^([^,]*+),([^,]*+)$", "$2 $1")
    phone_digits = when(
        col("contact_kind") == "phone", regexp_replace("contact", "[^0-9]", "")
    )
    normalized = contacts.distinct().withColumns(
        {
            "plain_name": regexp_replace(
                lower(given_name_first), r"[^\p{L}\p{N}]+", ""
            ),
            "plain_contact": coalesce(phone_digits, "contact"),
        }
    )
    is_matchable = (col("plain_name") != "") & ~col("plain_contact").rlike(
        r"^(.?)\1*+$"
    )
    # Shuffle compact hash keys instead of the full strings.
    account = struct(
        "customer_id",
        xxhash64("customer_name", "contact_kind", "contact").alias("profile"),
    )
    return normalized.filter(is_matchable).withColumns(
        {"account": account, "contact_id": xxhash64("plain_contact")}
    )


def _contact_blocking_keys(profiles: DataFrame, min_fuzzy_length: int) -> DataFrame:
    """Return blocking keys for the few contacts that are shared between customers or similar to another contact."""
    contacts = profiles.groupBy("contact_id", "plain_contact").agg(
        (F.min("customer_id") < F.max("customer_id")).alias("is_shared")
    )
    exact_keys = contacts.filter("is_shared").select(
        "contact_id", col("contact_id").alias("key")
    )
    # Contacts are distinct here, so each window partition is bounded by the number of single-character insertions.
    fuzzy_keys = (
        contacts.select(
            "contact_id",
            explode(_deletion_variant_hashes("plain_contact", min_fuzzy_length)).alias(
                "key"
            ),
        )
        .withColumn("contacts", count("*").over(Window.partitionBy("key")))
        .filter(col("contacts") > 1)
    )
    return (
        union_all([exact_keys, fuzzy_keys])
        .groupBy("contact_id")
        .agg(collect_set("key").alias("contact_keys"))
    )


def _deletion_variant_hashes(col_name: str, min_fuzzy_length: int) -> Column:
    """Hash the string and, if it has at least ``min_fuzzy_length`` characters, each single-character deletion."""
    past_end = length(col_name) + 1
    positions = sequence(
        when(past_end > min_fuzzy_length, 1).otherwise(past_end), past_end
    )
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(col_name, lit(""), pos, 1)))
    )


def _select_best_match(matches: DataFrame) -> DataFrame:
    left, right = col("own"), col("other")

    def similarity(field: str) -> Column:
        return 1 - levenshtein(left[field], right[field]) / greatest(
            length(left[field]), length(right[field])
        )

    match_details = struct(
        ((similarity("plain_name") + similarity("plain_contact")) / 2).alias(
            "similarity"
        ),
        left["customer_name"].alias("customer_name"),
        right["customer_name"].alias("matched_name"),
        left["contact_kind"].alias("contact_kind"),
        left["contact"].alias("contact"),
        right["contact"].alias("matched_contact"),
    )
    is_exact_match = (left["plain_name"] == right["plain_name"]) & (
        left["contact"] == right["contact"]
    )
    pairs = matches.groupBy(
        "account.customer_id", col("match.customer_id").alias("matched_customer_id")
    ).agg(
        F.max(match_details).alias("evidence"),
        bool_or(is_exact_match).alias("identical"),
    )
    return pairs.filter(~col("identical")).select(
        "customer_id", "matched_customer_id", "evidence.*"
    )
