"""Match places that were renamed or moved a little to their entry in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.quality import normalized_name
from skyfold.operators.silver import first_per_key, keyed
from skyfold.schemas import LOCATION_COLUMNS, MEASURES, measure_names
from skyfold.session import ship_package

#: Degrees that a place may lie off its registry entry, in latitude and in longitude.
TOLERANCE = "0.1"


def registry_entries(places: DataFrame, locations: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """The registry entry of each distinct place that has one, as (city, country, latitude, longitude, entry).

    An entry fits a place of the same country whose name is the same but for Unicode
    form, outer white space and case, if both coordinates are within ``tolerance``.
    The nearest one counts, by the sum of both differences, then the lowest id.
    Differences are exact decimals. Places and entries with a NULL never fit.
    """
    ship_package(places.sparkSession)
    own = places.select(*LOCATION_COLUMNS).dropna().distinct().withColumn("name", normalized_name("city"))
    entries = locations.select("location_id", *LOCATION_COLUMNS).dropna().withColumn("name", normalized_name("city"))

    def off(c: str):
        return F.abs(F.col(f"p.{c}").cast("decimal(20,12)") - F.col(f"e.{c}").cast("decimal(20,12)"))

    limit = F.lit(tolerance).cast("decimal(20,12)")
    near = own.alias("p").join(
        entries.alias("e"), (F.col("p.name") == F.col("e.name")) & (F.col("p.country") == F.col("e.country")) & (off("latitude") <= limit) & (off("longitude") <= limit))
    distance = F.struct(off("latitude") + off("longitude"), F.col("e.location_id"))
    nearest = F.min_by(F.struct("e.city", "e.latitude", "e.longitude"), distance)
    return near.groupBy(*(F.col(f"p.{c}") for c in LOCATION_COLUMNS)).agg(nearest.alias("entry"))


def unified_hours(history: DataFrame, bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Hours of the history and of the landed rows under the names and coordinates of the registry.

    Only distinct places are matched, never rows. A place without an entry keeps its own
    name and coordinates. Each place and hour comes once: the earliest extraction, of
    equal ones the smallest in its measures. The hours of a day come out in one task, so
    a daily rollup shuffles them no further.
    """
    columns = (*LOCATION_COLUMNS, "time", "extracted_at", *measure_names(MEASURES))
    rows = history.select(*columns).unionByName(keyed(bronze.filter(F.col("country").isNotNull())).select(*columns))
    entries = registry_entries(rows, locations)
    # The matched places are few beside their hours, which so needn't be shuffled for this join.
    named = rows.join(F.broadcast(entries), list(LOCATION_COLUMNS), "left")
    moved = {c: F.coalesce(F.col(f"entry.{c}"), F.col(c)) for c in ("city", "latitude", "longitude")}
    return first_per_key(named.withColumns(moved).drop("entry"), keys=(*LOCATION_COLUMNS, "time"), order=measure_names(MEASURES), by_day=True)
