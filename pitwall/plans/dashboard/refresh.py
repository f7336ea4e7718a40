"""Full refresh of the dashboard charts from the two warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnotnull, struct

from pitwall.functions.values import all_not_null
from pitwall.operators.joins import union_by_name
from pitwall.operators.latest import get_latest_per_key
from pitwall.parallel import map_concurrently
from pitwall.plans.dashboard import control, pace, standings, story
from pitwall.plans.warehouse.served import read_warehouse_export
from pitwall.schemas import LAP_KEY, LAP_TABLE, MESSAGE_TABLE
from pitwall.sinks.table import ParquetTable, read_last_write
from pitwall.workspace import materialise, new_folder


def refresh_charts(
    warehouse_tables: Mapping[str, DataFrame], location: str
) -> DataFrame:
    """Overwrite each chart's table under ``location`` and return the ``row_count`` per chart and session.

    The warehouse may contain duplicates, so laps are deduplicated by lap key and messages by id. Laps with a
    null position are excluded only from the running-order charts. Readers see a chart's previous table until
    the new one is fully written.
    """
    laps = _deduplicate_by_key(
        warehouse_tables[LAP_TABLE].filter(all_not_null(*LAP_KEY)), LAP_KEY
    )
    laps_with_position = laps.filter(isnotnull("position"))
    messages = _deduplicate_by_key(
        warehouse_tables[MESSAGE_TABLE].filter(isnotnull("session_key")), ["id"]
    )
    chart_builders = {
        "session_leaderboard": partial(standings.leaderboard, laps_with_position),
        "race_trace": partial(standings.trace, laps_with_position),
        "overtakes": partial(standings.passes, laps_with_position),
        "lead_spells": partial(story.spells_in_lead, laps_with_position),
        "close_battles": partial(story.battles, laps_with_position),
        "stint_summary": partial(story.stints, laps),
        "fastest_lap_ranking": partial(pace.fastest_laps, laps),
        "speed_trap_ranking": partial(pace.speed_traps, laps),
        "lap_time_trend": partial(pace.time_trend, laps),
        "team_pace_comparison": partial(pace.team_pace, laps),
        "lap_time_outliers": partial(pace.outliers, laps),
        "pace_trend_fit": partial(pace.pace_trends, laps),
        "lap_time_quantiles_approx": partial(pace.time_quantiles, laps),
        "flag_periods": partial(control.periods, messages),
        "laps_track_status": partial(control.track_status, laps, messages),
        "car_mentions": partial(control.mentioned_cars, messages, laps),
        "race_control_summary": partial(control.message_summary, messages),
    }

    def refresh_chart(chart_name: str) -> DataFrame:
        chart_df = chart_builders[chart_name]()
        table = ParquetTable(
            chart_df.sparkSession, f"{location}/{chart_name}", chart_df.schema
        )
        table.replace(chart_df)
        return table.read().selectExpr(f"'{chart_name}' AS chart", "session_key")

    written_charts = map_concurrently(laps.sparkSession, refresh_chart, chart_builders)
    return (
        union_by_name(written_charts.values())
        .groupBy("chart", "session_key")
        .agg(count("*").alias("row_count"))
    )


def read_chart(spark: SparkSession, location: str, chart_name: str) -> DataFrame:
    """Read a chart's table as of the last refresh. Its schema matches the output of the job of the same name."""
    return read_last_write(spark, f"{location}/{chart_name}")


def dashboard_refresh(spark: SparkSession, data: str) -> DataFrame:
    """Write every chart from the warehouse export and return row counts per chart and session.

    Each chart is a table with the output schema of the job of the same name; read it with :func:`read_chart`.
    """
    return refresh_charts(
        read_warehouse_export(spark, data), new_folder(spark, "dashboard")
    )


def _deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row with the highest id per key, breaking ties by most non-null columns, then by column values."""
    non_null_count = expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in df.columns)
    )
    return materialise(
        get_latest_per_key(df, keys, ["id", non_null_count, struct(*df.columns)])
    )
