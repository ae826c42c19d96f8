"""Find the zones that a differently spelled zone name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.plans import star
from fareflow.plans.zones import read_zone_json_revisions

#: One edit is allowed for this many characters of the longer name.
CHARACTERS_PER_EDIT = 5
#: Names within that limit of edits share a whole piece when the shorter is cut into one piece for this many characters.
PIECE = CHARACTERS_PER_EDIT - 1


def spelling(name: Column) -> Column:
    """A name as it is compared: lower case, without outer spaces and with single inner ones."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def _pieces(name: str) -> Column:
    """Cut a name into one piece more than it may have edits, so that one of them stays whole."""
    count = f"(length({name}) div {PIECE} + 1)"
    edge = f"length({name}) * {{}} div {count}"
    return F.expr(f"transform(sequence(0, int({count} - 1)), i -> substring({name}, int({edge.format('i')} + 1), "
                  f"int({edge.format('(i + 1)')} - {edge.format('i')})))")


def _fragments(name: str) -> Column:
    """All parts of a name that can be a piece of another: up to ``PIECE`` characters, and the empty one."""
    return F.expr(f"array_distinct(array_append(flatten(transform(sequence(1, greatest(length({name}), 1)), "
                  f"i -> transform(sequence(1, {PIECE}), n -> substring({name}, i, n)))), ''))")


def resolve_names(names: DataFrame, zones: DataFrame) -> DataFrame:
    """The zones whose names need the fewest edits to become each of ``names``: ``zone_name``, ``zone_ids``, ``distance``.

    ``names`` has ``zone_name``, ``zones`` ``LocationID`` and ``Zone``. An edit inserts, deletes or replaces one
    character; one is allowed per five characters of the longer name. All zones at the lowest distance are
    listed, none where no name is that close. Null names are left out and repeated ones answered once.

    Names are only compared where they share a piece that any two names within the limit must share.
    """
    asked = names.where(F.col("zone_name").isNotNull()).distinct().withColumn("asked", spelling(F.col("zone_name")))
    known = zones.where(F.col("Zone").isNotNull()).select("LocationID", spelling(F.col("Zone")).alias("known"))
    pieces = asked.select("asked").distinct().select("asked", F.explode(_pieces("asked")).alias("part"))
    fragments = known.select("known").distinct().select("known", F.explode(_fragments("known")).alias("part"))
    pairs = pieces.join(fragments, "part").select("asked", "known").distinct()
    longer = F.greatest(F.length("asked"), F.length("known"))
    close = pairs.withColumn("distance", F.levenshtein("asked", "known")).where(
        CHARACTERS_PER_EDIT * F.col("distance") <= longer)
    lowest = close.groupBy("asked").agg(F.min("distance").alias("distance"))
    found = close.join(lowest, ["asked", "distance"]).join(known, "known").groupBy("asked", "distance").agg(
        F.sort_array(F.collect_set("LocationID")).alias("zone_ids"))
    return asked.join(found, "asked", "left").select(
        "zone_name", F.coalesce("zone_ids", F.array().cast("array<int>")).alias("zone_ids"), "distance")


def zone_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current zones that each zone name of the lookup's earlier files most likely means."""
    names = read_zone_json_revisions(spark, tables_dir).select(F.col("Zone").alias("zone_name"))
    return resolve_names(names, star.clean_zones_of(spark, tables_dir))
