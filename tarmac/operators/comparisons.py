"""Carriers against their peers, years against the year before, and places against each other.

Each comparison first adds Silver up to one row per carrier and airport-month, per
carrier and year, or per airport. Windows and joins see only these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.kpis import KPI_COLUMNS
from tarmac.operators.partials import added_up, kpi_aggregates, partial_sums


def carrier_peer_comparison(silver: DataFrame) -> DataFrame:
    """Each carrier's delay per flight beside that of other carriers at the same airports in the same months.

    ``expected_delay_per_flight`` weighs the others' rate in an airport-month by the
    carrier's own flights there. Airport-months that a carrier has to itself don't
    count. Peers are summed from the rows before and after the carrier's own, never
    by subtraction, so that equal rates give equal figures.
    """
    keys = ["year", "month", "airport", "carrier"]
    own = (
        silver.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum("arr_flights").alias("flights"), F.sum("arr_delay").alias("delay"))
    )
    here = Window.partitionBy("airport", "year", "month").orderBy("carrier")
    before, after = here.rowsBetween(Window.unboundedPreceding, -1), here.rowsBetween(1, Window.unboundedFollowing)

    def of_others(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0.0)) + F.coalesce(F.sum(c).over(after), F.lit(0.0))

    compared = own.withColumns({"peer_flights": of_others("flights"), "peer_delay": of_others("delay")}).where("peer_flights > 0")
    flights = F.sum("flights")
    return compared.groupBy("carrier").agg(
        flights.alias("compared_flights"),
        (F.sum("delay") / flights).alias("delay_per_flight"),
        (F.sum(F.col("flights") * F.col("peer_delay") / F.col("peer_flights")) / flights).alias("expected_delay_per_flight"),
    )


def delay_change_drivers(silver: DataFrame) -> DataFrame:
    """The change in delay per flight since the previous year present, split by carrier and by cause.

    ``rate_effect`` is what a carrier's own change contributes, ``mix_effect`` what its
    growing or shrinking share of flights does. Over all carriers of a year, both add up
    to the change. A carrier that flew in only one of the two years has no rate effect.
    """
    sums = [F.sum("arr_flights").alias("flights"), F.sum("arr_delay").alias("delay")]
    carriers = silver.where(F.col("year").isNotNull()).groupBy("year", "carrier").agg(*sums)
    # One row per year; the window over them is as short as the history is long in years.
    in_order = Window.orderBy("year")
    years = (
        carriers.groupBy("year")
        .agg(F.sum("flights").alias("all_1"), F.sum("delay").alias("delay_1"))
        .withColumns({"all_0": F.lag("all_1").over(in_order), "delay_0": F.lag("delay_1").over(in_order), "next": F.lead("year").over(in_order)})
    )
    # A carrier's year is compared twice: with the year before it and with the one after.
    sides = F.array(
        F.struct(F.col("year").alias("of"), F.lit(1).alias("side")), F.struct(F.col("next").alias("of"), F.lit(0).alias("side"))
    )
    paired = carriers.join(years.select("year", "next"), "year").select("carrier", "flights", "delay", F.inline(sides))
    both = paired.groupBy("of", "carrier").agg(
        *[F.sum(F.when(F.col("side") == s, F.col(c))).alias(f"{c[0]}{s}") for c in ("flights", "delay") for s in (0, 1)]
    )
    compared = both.join(years.where(F.col("all_0").isNotNull()), both["of"] == years["year"])
    rate_0, rate_1 = F.col("d0") / F.col("f0"), F.col("d1") / F.col("f1")
    compared = compared.select(
        "year",
        "carrier",
        F.coalesce(rate_0, rate_1).alias("rate_0"),
        F.coalesce(rate_1, rate_0).alias("rate_1"),
        (F.coalesce("f0", F.lit(0.0)) / F.col("all_0")).alias("share_0"),
        (F.coalesce("f1", F.lit(0.0)) / F.col("all_1")).alias("share_1"),
        ((F.col("delay_0") / F.col("all_0") + F.col("delay_1") / F.col("all_1")) / 2).alias("overall"),
    )
    return compared.select(
        "year",
        "carrier",
        ((F.col("rate_1") - F.col("rate_0")) * (F.col("share_0") + F.col("share_1")) / 2).alias("rate_effect"),
        ((F.col("share_1") - F.col("share_0")) * ((F.col("rate_0") + F.col("rate_1")) / 2 - F.col("overall"))).alias("mix_effect"),
    )


def place_of(name: Column) -> tuple[Column, Column]:
    """Region and city of an airport named ``City, RG: Airport Name``; both null for other names."""
    head = F.substring_index(name, ":", 1)
    named = F.contains(name, F.lit(":")) & F.contains(head, F.lit(","))
    city = F.regexp_extract(head, r"(?s)^(.*),", 1)
    return F.when(named, F.trim(F.substring_index(head, ",", -1))), F.when(named, F.trim(city))


def region_city_rollup(silver: DataFrame) -> DataFrame:
    """The KPI set per city, per region and in total.

    An airport's place comes from the name on most of its rows, so spelling variants don't
    split it. Silver is added up to one row per airport; the three levels are grouping
    sets over these, and their means are means of Silver rows at every level.
    """
    named = partial_sums(silver, ["airport", "airport_name"])
    most = F.min(F.when(F.col("airport_name").isNotNull(), F.struct(-F.col("silver_rows"), "airport_name")))
    airports = named.groupBy("airport").agg(most["airport_name"].alias("name"), *added_up())
    region, city = place_of(F.when(F.col("airport").isNotNull(), F.col("name")))
    levels = airports.withColumns({"region": region, "city": city}).rollup("region", "city")
    level = F.when(F.grouping_id() == 0, "city").when(F.grouping_id() == 1, "region").otherwise("total")
    found = levels.agg(level.alias("level"), F.count("airport").alias("airports"), *[c.alias(n) for n, c in kpi_aggregates().items()])
    return found.select("level", "region", "city", "airports", *KPI_COLUMNS)
