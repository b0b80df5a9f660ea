"""Where place requests cluster, and how many of them find no restaurant nearby.

The globe is cut into cells of 1/8 degree.  Cells with requests that touch each
other form a cluster, across the antimeridian too.  There are at most four
million cells, however many requests arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.operators.components import components
from mercator.operators.within import near_any
from mercator.storage import write_table

PER_DEGREE = 8
COLUMNS = 360 * PER_DEGREE


def cell_id(lat: Column, lon: Column) -> Column:
    """Cells numbered row by row from the south-west corner; longitude 180 is -180."""
    row = F.floor(lat * PER_DEGREE) + 90 * PER_DEGREE
    column = F.pmod(F.floor(lon * PER_DEGREE) + 180 * PER_DEGREE, F.lit(COLUMNS))
    return (row * COLUMNS + column).cast("long")


def cell_clusters(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """(cell, cluster) for a table of distinct ``cell`` ids; a cluster is named by its smallest cell."""
    row, column = F.floor(F.col("cell") / COLUMNS), F.col("cell") % COLUMNS
    beside = lambda up, right: (row + up) * COLUMNS + F.pmod(column + right, F.lit(COLUMNS))
    touching = F.array(beside(0, 1), beside(1, -1), beside(1, 0), beside(1, 1)).cast("array<long>")
    links = cells.select("cell", F.explode(touching).alias("other")).join(cells.select(F.col("cell").alias("other")), "other", "left_semi")
    roots = components(spark, links.select("cell", "other"))
    return cells.join(roots, F.col("cell") == F.col("node"), "left").select("cell", F.coalesce("root", "cell").alias("cluster"))


def request_hotspots(spark: SparkSession, requests: DataFrame, places: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Per cluster and UTC hour: requests, and how many have none of ``places`` within ``radius_m``.

    ``requests`` has timestamp, lat and lon.  Requests are counted by place and hour before anything is joined.
    """
    micros = F.unix_micros("timestamp")
    counted = requests.groupBy("lat", "lon", F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour")).agg(F.count("*").alias("n"))
    counted = write_table(counted.withColumn("cell", cell_id(F.col("lat"), F.col("lon"))), spark, "requests_by_hour")
    clusters = cell_clusters(spark, write_table(counted.select("cell").distinct(), spark, "request_cells"))
    served = near_any(counted, places, radius_m)
    totals = (counted.join(served, ["lat", "lon"]).join(clusters, "cell").groupBy("cluster", "hour")
              .agg(F.sum("n").alias("n_requests"), F.sum(F.when(F.col("near"), 0).otherwise(F.col("n"))).alias("n_unserved")))
    return totals.select(
        ((F.floor(F.col("cluster") / COLUMNS) - 90 * PER_DEGREE) / PER_DEGREE).alias("cluster_lat"),
        ((F.col("cluster") % COLUMNS - 180 * PER_DEGREE) / PER_DEGREE).alias("cluster_lon"),
        "hour", "n_requests", "n_unserved", (F.col("n_unserved") / F.col("n_requests")).alias("unserved_share"))
