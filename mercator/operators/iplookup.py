"""IPv4 address to location by longest-prefix match over CIDR blocks.

Instead of a range (theta) join, each address is expanded into its network
key for every prefix length present in the block table (at most 33 lengths)
and equi-joined on ``(length, network key)``; the longest matching length
wins with a ``max`` per address.  The join is a plain hash or broadcast join the
optimizer can choose by size, and a hot network splits under adaptive skew
handling like any equi-join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.storage import write_table

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_value(ip: Column) -> Column:
    """Dotted IPv4 text (spaces trimmed) as a 32-bit number; null unless four parts 0-255."""
    t = F.trim(ip)
    parts = [F.regexp_extract(t, _IPV4, i) for i in range(1, 5)]
    nums = [F.when(p != "", p.cast("long")) for p in parts]
    ok = t.rlike(_IPV4)
    for n in nums:
        ok = ok & (n <= 255)
    value = nums[0] * (1 << 24) + nums[1] * (1 << 16) + nums[2] * (1 << 8) + nums[3]
    return F.when(F.coalesce(ok, F.lit(False)), value)


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """CIDR text -> (prefix length, network key = address >> (32 - length)) plus the block columns."""
    addr = ipv4_value(F.split_part(F.col("network"), F.lit("/"), F.lit(1)))
    length = F.split_part(F.col("network"), F.lit("/"), F.lit(2)).try_cast("int")
    ok = addr.isNotNull() & length.between(0, 32)
    return (
        blocks.select("*", addr.alias("_addr"), length.alias("plen"))
        .filter(ok)
        .withColumn("net_key", F.expr("shiftrightunsigned(_addr, 32 - plen)"))
        .drop("_addr")
    )


def prefix_lengths(blocks: DataFrame) -> list[int]:
    """The distinct prefix lengths of a block table (at most 33 values)."""
    return sorted(r[0] for r in parse_blocks(blocks).select("plen").distinct().collect())


def locate(pings: DataFrame, blocks: DataFrame, key: str = "ping_id", ip: str = "ip",
           keep: tuple[str, ...] = ("network", "lat", "lon", "city")) -> DataFrame:
    """Adds ``ip_value`` and the covering block's ``keep`` columns (null when not located).

    Rows that repeat ``key`` are copies; one stays.  Each distinct valid
    address is probed once per prefix length and keeps its longest block; rows
    without a valid address bypass the join.
    """
    parsed = parse_blocks(blocks).select("plen", "net_key", F.struct("plen", *keep).alias("block"))
    lengths = prefix_lengths(blocks)
    # Stored once: the lookup and both parts of the result read them.
    rows = write_table(pings.dropDuplicates([key]).withColumn("ip_value", ipv4_value(F.col(ip))), pings.sparkSession, "parsed_addresses")
    others = [c for c in rows.columns if c != key]
    valid = rows.filter(F.col("ip_value").isNotNull())
    probes = valid.select("ip_value").distinct().select(
        "ip_value", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("plen"))
    found = (probes.withColumn("net_key", F.expr("shiftrightunsigned(ip_value, 32 - plen)"))
             .join(parsed, ["plen", "net_key"]).groupBy("ip_value").agg(F.max("block").alias("block")))
    located = valid.join(found, "ip_value", "left").select(key, *others, *[F.col(f"block.{c}").alias(c) for c in keep])
    lost = rows.filter(F.col("ip_value").isNull()).select(
        key, *others, *[F.lit(None).cast(blocks.schema[c].dataType).alias(c) for c in keep])
    return located.unionByName(lost)
