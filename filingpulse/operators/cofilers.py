"""Co-filer graph analysis: connected components and distances from distressed companies.

A joint filing is never expanded into all company pairs, so the graph is no larger than the input.
Each iteration is checkpointed to shared storage, which keeps query plans short and lets the job
survive executor loss.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.text import is_valid_cik
from filingpulse.operators.components import find_connected_components
from filingpulse.operators.groups import with_group_summary
from filingpulse.schemas import LONG, schema_of
from filingpulse.session import new_scratch_folder
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.table import Table, materialize

_MEMBERS_PER_SALT = 1000
_FRONTIER_SCHEMA = schema_of(company=LONG, source=LONG)
_DISTANCE_SCHEMA = schema_of(company=LONG, source=LONG, hops=LONG)


def _with_company(records: DataFrame) -> DataFrame:
    """Keep records with a valid CIK and add it as the integer column ``company``."""
    cik = F.col("cik")
    return records.where(is_valid_cik(cik)).withColumn("company", cik.try_cast("long"))


def _format_cik(company: Column) -> Column:
    return F.lpad(company.cast("string"), 10, "0")


def _find_joint_filers(filers: DataFrame) -> DataFrame:
    """Return one row per joint filing and company, with the filing's lowest and highest CIK."""
    memberships = (
        filers.select(F.trim("accession_number").alias("filing"), "company")
        .where("filing != '' AND company IS NOT NULL")
        .distinct()
    )
    with_filing_stats = with_group_summary(
        memberships,
        "filing",
        spread_by="company",
        members=F.count("*"),
        lowest=F.min("company"),
        highest=F.max("company"),
    )
    return with_filing_stats.where("members > 1")


def cofiler_groups(records: DataFrame) -> DataFrame:
    """Return each company with the lowest CIK and the size of its connected component."""
    filers = _with_company(records)
    edges = (
        _find_joint_filers(filers)
        .where("company != lowest")
        .select("company", "lowest")
    )
    star_edges, num_nodes = find_connected_components(edges.toDF("high", "low"))
    memberships = star_edges.toDF("company", "group").union(
        star_edges.select("low", "low").distinct()
    )
    groups = with_group_summary(
        memberships, "group", "company", num_nodes, size=F.count("*")
    )
    companies = filers.select("company").distinct()
    return companies.join(groups, "company", "left").select(
        _format_cik(F.col("company")).alias("cik"),
        _format_cik(F.coalesce("group", "company")).alias("group_cik"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _build_hyperedges(filers: DataFrame) -> DataFrame:
    """Return one row per hyperedge (``tie``) and company, salting large ones to limit skew."""
    # All joint filings by the same two companies collapse into a single hyperedge.
    edge_key = F.struct(
        "lowest", "highest", F.expr("if(members > 2, filing, '') AS filing")
    )
    num_salts = F.ceil(F.col("members") / _MEMBERS_PER_SALT)
    salt = F.pmod(F.xxhash64("company"), num_salts)
    columns = (
        edge_key.alias("tie"),
        "company",
        salt.alias("part"),
        num_salts.alias("parts"),
    )
    return _find_joint_filers(filers).select(*columns).distinct()


def _expand_frontier(hyperedges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the members of each hyperedge incident to ``frontier``, with its lowest ``source``."""
    incident_edges = (
        hyperedges.join(frontier, "company")
        .groupBy("tie", "parts")
        .agg(F.min("source").alias("source"))
        .selectExpr("tie", "explode(sequence(0, parts - 1)) AS part", "source")
    )
    return hyperedges.join(incident_edges, ["tie", "part"]).select("company", "source")


def distress_exposure(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the nearest distressed company and its distance in hops for each reachable company.

    Runs a multi-source breadth-first search until the frontier is empty. Ties between equally
    distant sources go to the lowest CIK.
    """
    filers = _with_company(records)
    hyperedges, _ = materialize(_build_hyperedges(filers))
    # Each BFS level is a partition of one table, so the result's plan stays small at any depth.
    levels = Table(
        records.sparkSession,
        new_scratch_folder(records.sparkSession),
        _DISTANCE_SCHEMA,
        ("hops",),
    )

    distressed = filers.where(taxonomy.rates_event_as("CRITICAL"))
    candidates = distressed.selectExpr("company", "company AS source")
    recent_frontiers: list[DataFrame] = []
    for hops in count():
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        nearest = (
            reduce(
                DataFrame.union,
                recent_frontiers,
                candidates.withColumn("is_new", F.lit(True)),
            )
            .groupBy("company")
            .agg(F.min("source").alias("source"), F.every("is_new").alias("is_new"))
        )
        level = Table(levels.spark, f"{levels.path}/hops={hops}", _FRONTIER_SCHEMA)
        if not level.replace_counted(nearest.where("is_new"))["rows"]:
            break
        frontier = level.read()
        recent_frontiers = [
            *recent_frontiers[-1:],
            frontier.withColumn("is_new", F.lit(False)),
        ]
        candidates = _expand_frontier(hyperedges, frontier)

    return levels.read().select(
        _format_cik(F.col("company")).alias("cik"),
        "hops",
        _format_cik(F.col("source")).alias("source_cik"),
    )
