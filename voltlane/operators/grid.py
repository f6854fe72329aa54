"""Grid price and carbon series, tariffs, and charging cost split over clock hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlane.functions.timecols import day_type, hour_floor, parse_zoneless_utc, utc_date, utc_hour


def carbon_rekey(grid: DataFrame) -> DataFrame:
    """Replace the dated hour by ``hour_of_day``, row for row; already re-keyed input passes through."""
    cols = ["price_zone", "hour_of_day", "price_sek_per_kwh", "carbon_intensity_gco2_per_kwh"]
    if "datetime_hour" not in grid.columns and "hour_of_day" in grid.columns:
        return grid.select(*cols)
    return grid.select(
        "price_zone", F.substring("datetime_hour", 12, 2).try_cast("int").alias("hour_of_day"),
        "price_sek_per_kwh", "carbon_intensity_gco2_per_kwh",
    )


def grid_by_hour(grid: DataFrame) -> DataFrame:
    """One row per (zone, UTC hour): means of non-null spot price and carbon intensity."""
    return grid.groupBy("price_zone", parse_zoneless_utc(F.col("datetime_hour")).alias("hour_ts")).agg(
        F.avg("price_sek_per_kwh").alias("spot_sek_per_kwh"),
        F.avg("carbon_intensity_gco2_per_kwh").alias("carbon_intensity"),
    )


def hourly_profile(grid: DataFrame) -> DataFrame:
    """Mean price and carbon per zone, day type and hour, with its tariff band."""
    df = grid.distinct().withColumn("_ts", parse_zoneless_utc(F.col("datetime_hour")))
    df = df.select("price_zone", day_type(utc_date(F.col("_ts"))).alias("day_type"),
                   utc_hour(F.col("_ts")).alias("hour_of_day"), "price_sek_per_kwh",
                   "carbon_intensity_gco2_per_kwh")
    out = df.groupBy("price_zone", "day_type", "hour_of_day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("price_sek_per_kwh").alias("mean_price"),
        F.avg("carbon_intensity_gco2_per_kwh").alias("mean_carbon"),
    )
    band = (F.when(F.col("day_type") == "weekend", "weekend")
            .when(F.col("hour_of_day").between(8, 19), "peak").otherwise("off_peak"))
    return out.select("price_zone", "day_type", "hour_of_day", band.alias("band"), "samples",
                      "mean_price", "mean_carbon")


def with_price_zone(df: DataFrame, vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Add ``price_zone``: the region of the vehicle's home depot."""
    zone = vehicles.select("vehicle_id", "home_depot_id").join(
        F.broadcast(depots.select(F.col("depot_id").alias("home_depot_id"), F.col("region").alias("price_zone"))),
        "home_depot_id", "left").select("vehicle_id", "price_zone")
    return df.join(zone, "vehicle_id", "left")


def grid_rates_at_charging(pings: DataFrame, vehicles: DataFrame, depots: DataFrame,
                           tariffs: DataFrame, grid: DataFrame) -> DataFrame:
    """Tariff, spot price and carbon intensity for each charging ping."""
    df = pings.where(F.col("is_charging")).select("event_id", "vehicle_id", "ts")
    df = with_price_zone(df, vehicles, depots)
    df = df.select("event_id", "vehicle_id", "price_zone", day_type(utc_date(F.col("ts"))).alias("day_type"),
                   utc_hour(F.col("ts")).alias("hour_of_day"), hour_floor(F.col("ts")).alias("hour_ts"))
    t = F.broadcast(tariffs.select("price_zone", "day_type", "hour_of_day",
                                   F.col("price_sek_per_kwh").alias("tariff_sek_per_kwh")))
    df = df.join(t, ["price_zone", "day_type", "hour_of_day"], "left")
    df = df.join(grid_by_hour(grid), ["price_zone", "hour_ts"], "left")
    return df.select("event_id", "vehicle_id", "price_zone", "day_type", "hour_of_day",
                     "tariff_sek_per_kwh", "spot_sek_per_kwh", "carbon_intensity")


def split_by_hour(sessions: DataFrame) -> DataFrame:
    """One row per session and UTC clock hour overlapping ``[start_ts, end_ts)``.

    Adds ``hour_ts``, ``_share_kwh`` (grid energy in proportion to overlap
    seconds; a zero-length session puts all of it in its start hour) and
    ``overlap_s``. Rows per session are bounded by its length in hours.
    """
    start = F.unix_seconds("start_ts")
    end = F.unix_seconds("end_ts")
    total = end - start
    first_h = F.floor(start / 3600)
    last_h = F.when(total > 0, F.floor((end - 1) / 3600)).otherwise(first_h)
    s = sessions.withColumn("_h", F.explode(F.sequence(first_h, last_h)))
    h0 = F.col("_h") * 3600
    overlap = F.when(total > 0, F.least(end, h0 + 3600) - F.greatest(start, h0)).otherwise(F.lit(0))
    share = F.when(total > 0, overlap / total).otherwise(F.lit(1.0))
    return s.withColumn("_share_kwh", F.col("grid_kwh") * share).withColumn("overlap_s", overlap) \
            .withColumn("hour_ts", F.timestamp_seconds(h0)).drop("_h")


def charging_cost(sessions: DataFrame, vehicles: DataFrame, depots: DataFrame,
                  tariffs: DataFrame, grid: DataFrame) -> DataFrame:
    """Cost (SEK) and CO2 (g) per session, grid energy shared over the clock hours it spans.

    Each session is exploded into the UTC hours overlapping ``[start, end)``
    (at most the session's length in hours), priced per hour and summed back.
    """
    s = split_by_hour(with_price_zone(sessions.select("vehicle_id", "session_id", "start_ts", "end_ts", "grid_kwh"),
                                      vehicles, depots))
    s = s.withColumn("day_type", day_type(utc_date(F.col("hour_ts")))).withColumn("hour_of_day", utc_hour(F.col("hour_ts")))
    t = F.broadcast(tariffs.select("price_zone", "day_type", "hour_of_day", F.col("price_sek_per_kwh").alias("_price")))
    s = s.join(t, ["price_zone", "day_type", "hour_of_day"], "left")
    s = s.join(grid_by_hour(grid).select("price_zone", "hour_ts", "carbon_intensity"), ["price_zone", "hour_ts"], "left")
    out = s.groupBy("vehicle_id", "session_id", "start_ts").agg(
        F.first("grid_kwh").alias("grid_kwh"),
        F.count(F.lit(1)).alias("hours_spanned"),
        F.sum(F.col("_share_kwh") * F.col("_price")).alias("cost_sek"),
        F.sum(F.col("_share_kwh") * F.col("carbon_intensity")).alias("_co2"),
        F.count_if(F.col("carbon_intensity").isNull()).alias("_missing"),
        F.count_if(F.col("_price").isNull()).alias("_missing_price"),
    )
    return out.select(
        "vehicle_id", "session_id", "start_ts", "grid_kwh", "hours_spanned",
        F.when(F.col("_missing_price") == 0, F.col("cost_sek")).alias("cost_sek"),
        F.when(F.col("_missing") == 0, F.col("_co2")).alias("co2_g"),
    )


#: Tariffs repeat weekly. Weeks are counted in hours from 1970-01-01, a Thursday, so day 2 and 3 are the weekend.
WEEK_HOURS = 168


def weekly_prices(tariffs: DataFrame) -> DataFrame:
    """Per price zone, arrays over the hours of a week: ``price``, and before each hour the sum of prices and the hours without one."""
    hours = tariffs.select("price_zone").distinct().select("price_zone", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("_h"))
    hours = hours.withColumns({"day_type": F.when(F.floor(F.col("_h") / 24).isin(2, 3), "weekend").otherwise("weekday"), "hour_of_day": F.col("_h") % 24})
    priced = hours.join(tariffs, ["price_zone", "day_type", "hour_of_day"], "left")
    week = priced.groupBy("price_zone").agg(F.array_sort(F.collect_list(F.struct("_h", F.col("price_sek_per_kwh").alias("price")))).alias("_week"))
    price = F.transform("_week", lambda h: h.price)

    def before(values):
        return F.transform(F.sequence(F.lit(0), F.lit(WEEK_HOURS)), lambda n: F.aggregate(F.slice(values, 1, n), F.lit(0.0), lambda a, b: a + b))
    return week.select("price_zone", price.alias("price"), before(F.transform(price, lambda p: F.coalesce(p, F.lit(0.0)))).alias("price_sum"),
                       before(F.transform(price, lambda p: p.isNull().cast("double"))).alias("unpriced"))


def _until(sums: Column, hour: Column) -> Column:
    """Sum over all hours before ``hour``, counted from 1970, given the sums before each hour of a week."""
    return F.floor(hour / WEEK_HOURS) * sums[WEEK_HOURS] + sums[F.pmod(hour, F.lit(WEEK_HOURS)).cast("int")]


def mean_price(start: Column, seconds: Column) -> Column:
    """Mean price over ``seconds`` from ``start`` (Unix time) by the arrays of :func:`weekly_prices`; null if an hour has none.

    Without duration, it is the price of the hour of ``start``.
    """
    end = start + seconds

    def price_at(hour):
        return F.coalesce(F.col("price")[F.pmod(hour, F.lit(WEEK_HOURS)).cast("int")], F.lit(0.0))

    def paid_until(t):
        hour = F.floor(t / 3600)
        return _until(F.col("price_sum"), hour) + price_at(hour) * F.pmod(t, F.lit(3600)) / 3600
    first, last = F.floor(start / 3600), F.floor(F.greatest(start, end - 1) / 3600)
    unpriced = _until(F.col("unpriced"), last + 1) - _until(F.col("unpriced"), first)
    return F.when(unpriced == 0, F.when(seconds > 0, (paid_until(end) - paid_until(start)) * 3600 / seconds).otherwise(price_at(first)))


def charging_window_savings(sessions: DataFrame, trips: DataFrame, pings: DataFrame, vehicles: DataFrame, depots: DataFrame,
                            tariffs: DataFrame) -> DataFrame:
    """What each session would have cost in the cheapest equally long window while the vehicle stood parked.

    The vehicle is parked from its last trip's end (or first ping) to its next trip's start (or last ping). As a window moves,
    its cost changes at a steady rate until one of its ends meets a full hour. The cheapest one therefore begins or ends on a
    full hour or at an end of the stay, and only those are priced, within a week since prices repeat. A window that touches
    an hour without a tariff does not count.
    """
    ends = pings.groupBy("vehicle_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    s = sessions.select("vehicle_id", "session_id", "start_ts", "end_ts", "grid_kwh")
    # Sessions and trips are few per vehicle. Both kinds in one series: the last trip end before and the next trip start after.
    marks = s.withColumns({"_from": F.col("start_ts"), "_to": F.col("end_ts")}).unionByName(
        trips.select("vehicle_id", F.col("end_ts").alias("_from"), F.col("start_ts").alias("_to"), F.lit(True).alias("_trip")), allowMissingColumns=True)
    by_end = Window.partitionBy("vehicle_id").orderBy("_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_start = Window.partitionBy("vehicle_id").orderBy("_to").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    parked = marks.withColumn("_before", F.max(F.when(F.col("_trip"), F.col("_from"))).over(by_end)).withColumn(
        "_after", F.min(F.when(F.col("_trip"), F.col("_to"))).over(by_start)).where("_trip is null").join(ends, "vehicle_id", "left")
    parked = with_price_zone(parked, vehicles, depots).select(
        "vehicle_id", "session_id", "start_ts", "end_ts", "grid_kwh", "price_zone",
        F.coalesce("_before", "_first").alias("dwell_start_ts"), F.coalesce("_after", "_last").alias("dwell_end_ts"))
    week = F.broadcast(weekly_prices(tariffs))  # configuration: a row for each price zone
    priced = parked.join(week, "price_zone", "left").withColumns({
        "_start": F.unix_seconds("start_ts"), "_length": F.unix_seconds("end_ts") - F.unix_seconds("start_ts"),
        "_low": F.unix_seconds("dwell_start_ts"), "_high": F.unix_seconds("dwell_end_ts")})
    length = F.col("_length")
    latest = F.least(F.col("_high") - length, F.col("_low") + WEEK_HOURS * 3600)
    hours = F.transform(F.sequence(F.floor(F.col("_low") / 3600), F.floor((latest + length) / 3600)), lambda h: h * 3600)
    starts = F.concat(F.array("_start", "_low", latest), hours, F.transform(hours, lambda h: h - length))
    allowed = F.filter(F.array_distinct(starts), lambda t: (t == F.col("_start")) | (t >= F.col("_low")) & (t <= latest))
    costs = F.transform(allowed, lambda t: F.struct((F.col("grid_kwh") * mean_price(t, length)).alias("cost"), t.alias("start")))
    out = priced.withColumns({"cost_sek": F.col("grid_kwh") * mean_price(F.col("_start"), length),
                              "_best": F.array_min(F.filter(costs, lambda c: c.cost.isNotNull()))})
    saving = F.col("cost_sek") - F.col("_best.cost")
    return out.select("vehicle_id", "session_id", "start_ts", "dwell_start_ts", "dwell_end_ts", "grid_kwh", "cost_sek",
                      F.col("_best.cost").alias("best_cost_sek"), F.timestamp_seconds("_best.start").alias("best_start_ts"),
                      F.when(saving < 1e-6, 0.0).otherwise(saving).alias("saving_sek"))


def depot_energy_demand(sessions: DataFrame, vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Grid energy drawn per home depot and UTC hour by charging sessions, against installed power.

    Each session's grid energy is spread over the hours it spans. ``mean_kw`` is
    the hour's energy over one hour; ``installed_kw`` is charger count times the
    depot's maximum charger power; ``load_share`` is their ratio.
    """
    s = sessions.select("vehicle_id", "session_id", "start_ts", "end_ts", "grid_kwh").join(
        vehicles.select("vehicle_id", F.col("home_depot_id").alias("depot_id")), "vehicle_id", "left")
    h = split_by_hour(s)
    per = h.groupBy("depot_id", "hour_ts").agg(
        F.count_distinct("vehicle_id", "session_id", "start_ts").alias("sessions_active"),
        F.sum("_share_kwh").alias("grid_kwh"),
        F.sum("overlap_s").alias("session_seconds"))
    dep = F.broadcast(depots.select("depot_id", "charger_count", "max_charger_power_kw"))
    out = per.join(dep, "depot_id", "left")
    installed = F.col("charger_count") * F.col("max_charger_power_kw")
    return out.select(
        "depot_id", "hour_ts", "sessions_active", "grid_kwh", F.col("grid_kwh").alias("mean_kw"),
        (F.col("session_seconds") / 3600.0).alias("charger_hours"), installed.alias("installed_kw"),
        F.when(installed > 0, F.col("grid_kwh") / installed).alias("load_share"))
