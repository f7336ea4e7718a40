"""Entity resolution for teams across name and colour changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    min_by,
    nullif,
    regexp_replace,
)

from pitwall.functions.values import normalize_name
from pitwall.operators.components import find_component_roots
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise


def build_team_lineages(drivers: DataFrame) -> DataFrame:
    """Group teams into connected components by shared colour, labelling each with its earliest team name."""
    colour = nullif(regexp_replace(normalize_name("team_colour"), "^#", ""), lit(""))
    normalized = drivers.select(
        normalize_name("team_name").alias("team"), colour.alias("colour"), "ingest_seq"
    )
    team_colours = materialise(
        normalized.filter("team != ''")
        .groupBy("team", "colour")
        .agg(count("*").alias("records"), F.min("ingest_seq").alias("first_seq"))
    )
    # Linking each team to one hub team per colour gives the same components as linking every pair.
    hub_teams = team_colours.groupBy("colour").agg(F.min("team").alias("wearer"))
    roots = find_component_roots(
        team_colours.join(hub_teams, "colour"), "team", "wearer"
    ).withColumnRenamed("node", "team")
    with_roots = team_colours.join(roots, "team", "left").withColumn(
        "root", coalesce("root", "team")
    )
    lineages = with_roots.groupBy("root").agg(
        min_by("team", "first_seq").alias("lineage"),
        count_distinct("team").alias("lineage_teams"),
        count_distinct("colour").alias("lineage_colours"),
    )
    teams = with_roots.groupBy("root", "team").agg(F.sum("records").alias("records"))
    return teams.join(lineages, "root").select(
        "team", "lineage", "lineage_teams", "lineage_colours", "records"
    )


def team_lineage(spark: SparkSession, data: str) -> DataFrame:
    """Map each team name to its lineage, so that history can be reported under one identity.

    Returns one row per name, ignoring case and surrounding spaces. Two names are linked if they ever used the same colour.
    """
    return build_team_lineages(read_table(spark, data, "drivers"))
