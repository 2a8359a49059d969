"""DNS zone checks: misconfigurations, CNAME chains, reverse DNS and shared addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.names import (
    canonical_name,
    label_count,
    last_labels,
    reverse_name,
)
from floodgauge.functions.votes import null_as_false
from floodgauge.operators.graph import connected_components, follow_links
from floodgauge.operators.joins import skew_aware_join


def canonicalise_records(records: DataFrame) -> DataFrame:
    """Canonicalise record names and types, and add ``target``: ``rdata`` as a canonical name."""
    return records.select(
        canonical_name("zone_name").alias("zone_name"),
        canonical_name("owner_name").alias("owner_name"),
        F.upper("rtype").alias("rtype"),
        "preference",
        "rdata",
        canonical_name("rdata").alias("target"),
    )


def get_alias_edges(canonical: DataFrame) -> DataFrame:
    """Return one ``source`` to ``target`` edge per alias, using the smallest of its targets."""
    aliases = canonical.where(F.col("rtype") == "CNAME")
    return aliases.groupBy(F.col("owner_name").alias("source")).agg(
        F.min("target").alias("target")
    )


def find_enclosing_zones(names: DataFrame, canonical: DataFrame) -> DataFrame:
    """Find the deepest ``zone_name`` at or above each distinct ``name``; drop names with no zone.

    Each name is joined on its ancestor domains, so the cost does not depend on the number of
    zones. Ancestors at depths that have no zone, such as top-level domains, are skipped.
    """
    zones = canonical.select("zone_name").distinct()
    zone_depths = zones.agg(F.collect_set(label_count(F.col("zone_name")))).scalar()
    name, depth = F.col("name"), F.col("depth")
    ancestors = (
        names.distinct()
        .withColumn("depths", zone_depths)
        .select(name, F.explode("depths").alias("depth"))
        .where(depth <= label_count(name))
    )
    return (
        skew_aware_join(
            ancestors, zones, last_labels(name, depth) == F.col("zone_name"), "semi"
        )
        .groupBy(name)
        .agg(F.max(depth).alias("depth"))
        .select(name, last_labels(name, depth).alias("zone_name"))
    )


def resolve_alias_chains(records: DataFrame) -> DataFrame:
    """Resolve every alias to its final name, flagging loops and dangling targets."""
    canonical = canonicalise_records(records)
    owners = canonical.select(
        F.col("owner_name").alias("destination"), F.lit(True).alias("owns")
    )
    status = (
        F.when(F.col("destination").isNull(), "loop")
        .when(F.col("owns"), "resolved")
        .otherwise("dangling")
    )
    chains = follow_links(get_alias_edges(canonical))
    return skew_aware_join(chains, owners.distinct(), "destination", "left").select(
        F.col("source").alias("alias_name"),
        F.col("destination").alias("final_name"),
        "hops",
        status.alias("status"),
    )


def group_connected_names(records: DataFrame) -> DataFrame:
    """Group names into connected components linked by aliases or shared addresses."""

    def node_struct(is_address: Column, text: Column) -> Column:
        # Names sort before addresses, so a component's smallest node is its smallest name.
        return F.struct(is_address.alias("is_address"), text.alias("text"))

    is_alias = F.col("rtype") == "CNAME"
    has_address = F.col("rtype").isin("A", "AAAA") & (F.col("rdata") != "")
    edge_target = F.when(is_alias, F.col("target")).otherwise(F.lower("rdata"))
    members = connected_components(
        canonicalise_records(records)
        .where(is_alias | has_address)
        .select(
            node_struct(F.lit(False), F.col("owner_name")).alias("source"),
            node_struct(~is_alias, edge_target).alias("target"),
        )
    )
    is_address = F.col("node.is_address")
    component_sizes = members.groupBy("component").agg(
        F.count_if(~is_address).alias("name_count"),
        F.count_if(is_address).alias("address_count"),
    )
    return skew_aware_join(
        members.where(~is_address), component_sizes, "component"
    ).select(
        F.col("node.text").alias("dns_name"),
        F.col("component.text").alias("group_name"),
        "name_count",
        "address_count",
    )


def with_ptr_names(df: DataFrame, ip_column: str, records: DataFrame) -> DataFrame:
    """Add ``ptr_names``: the sorted PTR targets for the IPv4 address in ``ip_column``."""
    ptr_lookup = (
        canonicalise_records(records)
        .where(F.col("rtype") == "PTR")
        .groupBy(F.col("owner_name").alias("_reverse_name"))
        .agg(F.sort_array(F.collect_set("target")).alias("ptr_names"))
    )
    return (
        skew_aware_join(
            df, ptr_lookup, reverse_name(ip_column) == F.col("_reverse_name"), "left"
        )
        .withColumn("ptr_names", F.coalesce("ptr_names", F.array()))
        .drop("_reverse_name")
    )


def check_reverse_dns(records: DataFrame) -> DataFrame:
    """Check that each A record's address has a PTR record matching its owner name."""
    addresses = (
        canonicalise_records(records)
        .where(F.col("rtype") == "A")
        .select("owner_name", F.col("rdata").alias("address"))
        .distinct()
    )
    status = (
        F.when(F.size("ptr_names") == 0, "missing")
        .when(F.array_contains("ptr_names", F.col("owner_name")), "match")
        .otherwise("mismatch")
    )
    return with_ptr_names(addresses, "address", records).withColumn("status", status)


def audit_zones(records: DataFrame) -> DataFrame:
    """Return zone misconfigurations, one row per zone, owner name and ``finding`` type."""
    canonical = canonicalise_records(records)
    return (
        _find_apex_faults(canonical)
        .union(_find_owner_faults(canonical))
        .union(_find_target_faults(canonical))
    )


def _explode_findings(df: DataFrame, **conditions: Column) -> DataFrame:
    findings = F.array(*(F.when(cond, finding) for finding, cond in conditions.items()))
    exploded = df.select(
        "zone_name", "owner_name", F.explode(findings).alias("finding")
    )
    return exploded.where(F.col("finding").isNotNull())


def _find_apex_faults(canonical: DataFrame) -> DataFrame:
    def has_apex_record(rtype: str) -> Column:
        return F.bool_or(
            (F.col("owner_name") == F.col("zone_name")) & (F.col("rtype") == rtype)
        )

    zones = (
        canonical.groupBy("zone_name")
        .agg(
            has_apex_record("SOA").alias("has_soa"),
            has_apex_record("NS").alias("has_ns"),
        )
        .withColumn("owner_name", F.col("zone_name"))
    )
    return _explode_findings(zones, no_soa=~F.col("has_soa"), no_ns=~F.col("has_ns"))


def _find_owner_faults(canonical: DataFrame) -> DataFrame:
    is_alias = F.col("rtype") == "CNAME"
    alias_target = F.when(is_alias, canonical_name("rdata"))
    has_mixed_types = F.bool_or(is_alias) & F.bool_or(~is_alias)
    owners = (
        canonical.groupBy("zone_name", "owner_name", "rtype", "preference", "rdata")
        .count()
        .groupBy("zone_name", "owner_name")
        .agg(
            (F.max("count") > 1).alias("repeats"),
            (has_mixed_types | (F.min(alias_target) != F.max(alias_target))).alias(
                "conflicts"
            ),
        )
    )
    return _explode_findings(
        owners, duplicate=F.col("repeats"), cname_conflict=F.col("conflicts")
    )


def _find_target_faults(canonical: DataFrame) -> DataFrame:
    is_alias = F.col("rtype") == "CNAME"
    references = canonical.where(F.col("rtype").isin("CNAME", "MX", "NS"))
    owners = canonical.groupBy(F.col("owner_name").alias("target")).agg(
        F.bool_or(is_alias).alias("target_is_alias")
    )
    in_zone_targets = find_enclosing_zones(
        references.select(F.col("target").alias("name")), canonical
    ).select(F.col("name").alias("target"), F.lit(True).alias("target_is_served"))
    return _explode_findings(
        skew_aware_join(
            references, owners.join(in_zone_targets, "target", "full"), "target"
        ),
        dangling=null_as_false(F.col("target_is_served"))
        & F.col("target_is_alias").isNull(),
        alias_target=~is_alias & F.col("target_is_alias"),
    ).distinct()
