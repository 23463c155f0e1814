"""Name probes looked up in the people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import utc_day

from eddy.functions.text import format_pair
from eddy.operators.lookup import dimension, enrich, entries, single_map
from eddy.session import new_folder
from eddy.sources.lines import write_lines
from eddy.sources.snapshots import VersionedTable
from eddy.sources.tables import load_table


def people_by_name(people: DataFrame) -> DataFrame:
    """One row per name (null names together): the row loaded last wins, even with a null age."""
    return dimension(people, "name", ["person_seq"], ["age", "person_seq", "registered_at"])


def enriched_probes(people: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe with the age of its name, ``found`` and the ``name,age`` text form."""
    dim = people_by_name(people).select("name", "age")
    out = enrich(probes.select("probe_id", "name"), dim, on="name")
    return out.select("probe_id", "name", "age", "found", format_pair(F.col("name"), F.col("age")).alias("text"))


def name_age_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each people row as a single-entry map from name to age."""
    p = load_table(spark, base_dir, "people")
    return p.select("person_seq", entries(p, "name", "age").alias("entry"))


def people_lookup_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """All people merged into one name-to-age map (later rows win), plus whether a null name exists."""
    dim = people_by_name(load_table(spark, base_dir, "people"))
    return single_map(dim, "name", "age", name="ages",
                      extra=[F.max(F.col("name").isNull()).alias("has_null_name")])


def people_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge people into a persisted one-row-per-name table, the row loaded last winning."""
    people = load_table(spark, base_dir, "people")
    table = VersionedTable(spark, new_folder(spark, "people"), key="name", order=["person_seq"])
    table.merge(people)
    table.merge(people)
    return table.current().select("name", "age", "person_seq", "registered_at")


def probe_miss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of probes that found a person, missed, or had no name."""
    names = load_table(spark, base_dir, "people").select("name").distinct()
    probes = load_table(spark, base_dir, "name_probes")
    hit = enrich(probes.select("probed_at", "name"), names, on="name")
    return (hit.groupBy(utc_day(F.col("probed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("probes"), F.count(F.when(F.col("found"), True)).alias("found"),
                 F.count(F.when(~F.col("found"), True)).alias("missed"),
                 F.count(F.when(F.col("name").isNull(), True)).alias("null_names")))


def broadcast_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich every probe from the people table held by every task; write ``name,age`` lines.

    Returns the enriched rows; the text lines are written to a fresh folder
    under the session's working folder.
    """
    rows = enriched_probes(load_table(spark, base_dir, "people"), load_table(spark, base_dir, "name_probes"))
    rows = rows.checkpoint()
    write_lines(rows.select("text"), new_folder(spark, "lookup-lines"))
    return rows
