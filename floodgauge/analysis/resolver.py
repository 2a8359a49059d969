"""Batch DNS resolution against zone records, following authoritative server behaviour.

Each distinct question is resolved once and the result is joined back to the matching requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.requests import deduplicate_requests
from floodgauge.analysis.zones import (
    get_alias_edges,
    canonicalise_records,
    find_enclosing_zones,
)
from floodgauge.functions.names import ascii_lower, canonical_name
from floodgauge.operators.graph import follow_links
from floodgauge.operators.joins import skew_aware_join
from floodgauge.operators.selection import drop_nulls
from floodgauge.schemas import EVENT_ORDER
from floodgauge.session import parallel_map
from floodgauge.workspace import materialize

MAX_ALIAS_HOPS = 8
QUESTION = ("qname", "qtype")
STATUSES = ("answer", "nodata", "nxdomain", "out_of_zone", "loop")


def canonicalise_questions(queries: DataFrame) -> DataFrame:
    """Drop rows with a null ``qname`` or ``qtype`` and canonicalise both columns."""
    canonical = {"qname": canonical_name("qname"), "qtype": F.upper("qtype")}
    return drop_nulls(queries, *QUESTION).withColumns(canonical)


def resolve(
    questions: DataFrame, records: DataFrame, max_hops: int = MAX_ALIAS_HOPS
) -> DataFrame:
    """Return ``zone_name``, ``final_name``, ``hops``, ``status`` and ``answers`` per question.

    Questions must be canonical. Only the deepest enclosing zone is authoritative for a name, so a
    child zone shadows its parent's records. Aliases are followed across zones unless the query
    type is CNAME; a chain longer than ``max_hops`` counts as a loop. Wildcards are not supported.
    """
    questions = materialize(questions.select(*QUESTION).distinct())
    canonical = materialize(canonicalise_records(records))
    record_names = F.array(
        "owner_name", F.when(F.col("rtype") == "CNAME", F.col("target"))
    )
    names = canonical.select(F.explode(record_names).alias("name")).union(
        questions.select("qname")
    )
    zones = materialize(find_enclosing_zones(names, canonical))
    authoritative = materialize(
        canonical.join(
            zones.withColumnRenamed("name", "owner_name"), ["owner_name", "zone_name"]
        )
    )
    resolved = _resolve_aliases(questions, authoritative, max_hops)
    qname_zones = zones.withColumnRenamed("name", "qname")
    return _look_up_answers(
        resolved.join(qname_zones, "qname", "left"), authoritative, zones
    ).select(*QUESTION, "zone_name", "final_name", "hops", "status", "answers")


def resolve_queries(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each logged request with its zone, answers and status."""
    queries = canonicalise_questions(requests)
    resolutions = resolve(queries, records)
    resolved = skew_aware_join(
        deduplicate_requests(queries, *QUESTION), resolutions, QUESTION
    )
    return resolved.select(*EVENT_ORDER, *resolutions.columns)


def compute_query_list_coverage(
    lists: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Resolve the ``entries`` of each query list and count them by resolution status."""
    query_counts = materialize(
        canonicalise_questions(entries).groupBy("file_id", *QUESTION).count()
    )
    count = F.col("count")
    coverage = (
        skew_aware_join(query_counts, resolve(query_counts, records), QUESTION)
        .groupBy("file_id")
        .agg(
            F.sum(count).alias("queries"),
            F.count_distinct("qname").alias("distinct_names"),
            *(
                F.sum(F.when(F.col("status") == s, count)).alias(f"{s}_count")
                for s in STATUSES
            ),
        )
    )
    return lists.select("file_id").join(coverage, "file_id", "left").fillna(0)


def find_changed_answers(
    requests: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Find logged questions that two record tables resolve differently, with usage counts.

    The ``effect`` is ``broken`` or ``gained`` where only one table has an answer, and otherwise
    ``changed``. The comparison ignores case, TTLs and preferences.
    """
    queries = deduplicate_requests(
        canonicalise_questions(requests), *QUESTION, "client_id"
    )
    query_counts = materialize(
        queries.groupBy(*QUESTION).agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_id").alias("clients"),
        )
    )
    normalised = F.sort_array(F.array_distinct(F.transform("answers", ascii_lower)))
    tables = {"before": before, "after": after}

    def resolve_version(version: str) -> DataFrame:
        columns = F.col("status").alias(f"status_{version}"), normalised.alias(
            f"answers_{version}"
        )
        return resolve(query_counts, tables[version]).select(*QUESTION, *columns)

    old, new = parallel_map(requests.sparkSession, resolve_version, list(tables))
    had_answer, has_answer = (
        F.col(f"status_{version}") == "answer" for version in tables
    )
    broken_or_gained = F.when(had_answer, "broken").otherwise("gained")
    effect = F.when(had_answer == has_answer, "changed").otherwise(broken_or_gained)
    detail_columns = [
        f"{field}_{version}" for field in ("status", "answers") for version in tables
    ]
    return (
        old.join(new, list(QUESTION))
        .where("status_before <> status_after OR answers_before <> answers_after")
        .join(query_counts, list(QUESTION))
        .select(
            *QUESTION, effect.alias("effect"), *detail_columns, "requests", "clients"
        )
    )


def _resolve_aliases(
    questions: DataFrame, authoritative: DataFrame, max_hops: int
) -> DataFrame:
    """Follow CNAME chains to add each question's ``final_name`` (null for a loop) and ``hops``."""
    chains = follow_links(get_alias_edges(authoritative), max_hops)
    should_follow = F.col("source").isNotNull() & (F.col("qtype") != "CNAME")
    return questions.join(chains, F.col("qname") == F.col("source"), "left").select(
        *QUESTION,
        F.when(should_follow, F.col("destination"))
        .otherwise(F.col("qname"))
        .alias("final_name"),
        F.when(should_follow, F.coalesce("hops", F.lit(max_hops)))
        .otherwise(0)
        .alias("hops"),
    )


def _look_up_answers(
    questions: DataFrame, authoritative: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the ``status`` and ``answers`` for each question's final name."""
    records = authoritative.withColumnsRenamed(
        {"owner_name": "final_name", "rtype": "qtype"}
    )
    answers = records.groupBy("final_name", "qtype").agg(
        F.lit(True).alias("is_answered"),
        F.sort_array(F.collect_set("rdata")).alias("answers"),
    )
    in_zone_names = (
        zones.select(
            F.col("name").alias("final_name"), F.lit(False).alias("owns_records")
        )
        .union(records.select("final_name", F.lit(True)))
        .groupBy("final_name")
        .agg(F.bool_or("owns_records").alias("owns_records"))
    )
    status = (
        F.when(F.col("final_name").isNull(), "loop")
        .when(F.col("is_answered"), "answer")
        .when(F.col("owns_records"), "nodata")
        .when(~F.col("owns_records"), "nxdomain")
        .otherwise("out_of_zone")
    )
    with_ownership = skew_aware_join(questions, in_zone_names, "final_name", "left")
    with_answers = skew_aware_join(
        with_ownership, answers, ["final_name", "qtype"], "left"
    )
    return with_answers.withColumns(
        {"status": status, "answers": F.coalesce("answers", F.array())}
    )
