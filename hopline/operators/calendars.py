"""Service calendars: on which dates each trip runs. A feed without any calendar row runs all its trips daily.

A feed has far fewer *day types*, which are distinct sets of running services, than dates. Work that depends on the
timetable is done once per day type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.operators.timetable import TRIP_KEYS
from hopline.plans.balance import hint_shuffle_hash
from hopline.plans.scratch import materialize, measure
from hopline.plans.unions import union
from hopline.sources.tables import WEEKDAYS

SERVICE_KEYS = ["feed_id", "service_id"]
SERVICE_DAY_KEYS = ["feed_id", "service_date"]
DAY_TYPE_KEYS = ["feed_id", "day_type"]

_ADDED, _REMOVED = 1, 2

# Two-digit hours reach at most this many days past a service day's beginning.
_MAX_LOOKBACK_DAYS = 99 // 24


def _parse_date(text: str) -> Column:
    """``YYYYMMDD`` as a date, or null unless it names a real day from 1900 on."""
    digits = F.trim(text)
    day = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    ).try_cast("date")
    return F.when(digits.rlike(r"\A[0-9]{8}\z") & (digits >= "1900"), day)


def _set_hash(*members: str) -> Column:
    """An aggregate that names a set of distinct rows."""
    return F.bit_xor(F.xxhash64(*members))


def service_dates(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """``(feed_id, service_id, service_date)``: weekly patterns and added dates, less the removed ones.

    Rows with an invalid date, a reversed period or no service do nothing. ``first`` and ``last`` limit the dates.
    """

    def limited(rows: DataFrame, start: str, end: str) -> DataFrame:
        dated = rows.withColumns(
            {"start": _parse_date(start), "end": _parse_date(end)}
        ).dropna(subset=[*SERVICE_KEYS, "start", "end"])
        start = F.greatest("start", F.lit(first).cast("date"))
        end = F.least("end", F.lit(last).cast("date"))
        return dated.withColumns(
            {"start": F.unix_date(start), "end": F.unix_date(end)}
        ).where("start <= end")

    weekly = (
        limited(calendar.distinct(), "start_date", "end_date")
        .withColumn("day", F.expr("explode(sequence(start, end))"))
        .where(F.array(*WEEKDAYS)[F.weekday(F.date_from_unix_date("day"))] == 1)
        .selectExpr(*SERVICE_KEYS, "day", "false AS removed")
    )
    exceptions = (
        limited(calendar_dates, "exception_date", "exception_date")
        .where(F.col("exception_type").isin(_ADDED, _REMOVED))
        .selectExpr(
            *SERVICE_KEYS, "start AS day", f"exception_type = {_REMOVED} AS removed"
        )
    )
    days = (
        union(weekly, exceptions)
        .groupBy(*SERVICE_KEYS, "day")
        .agg(F.bool_or("removed").alias("removed"))
    )
    return days.where("NOT removed").select(
        *SERVICE_KEYS, F.date_from_unix_date("day").alias("service_date")
    )


def rides_by_day_type(
    days: DataFrame,
    rides: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    trip_services: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """The ``day_type`` of those ``(feed_id, service_date)`` on which something runs, and each day type's rides.

    These include the rides after midnight of trips that began on earlier dates, with their times counted anew.
    """
    days, seen = measure(
        days.select(SERVICE_DAY_KEYS).distinct(),
        first=F.min("service_date") - _MAX_LOOKBACK_DAYS,
        last=F.max("service_date"),
    )
    with_calendar = materialize(
        union(calendar.select("feed_id"), calendar_dates.select("feed_id")).distinct()
    )
    links = trip_services.join(with_calendar, "feed_id").distinct()
    rides = materialize(
        rides.join(with_calendar.withColumn("is_dated", F.lit(True)), "feed_id", "left")
        .join(hint_shuffle_hash(links), TRIP_KEYS, "left")
        .withColumn("service_id", F.expr("IF(is_dated, service_id, 0)"))
        .select(
            *SERVICE_KEYS,
            "trip_id",
            "call_no",
            "from_stop",
            "to_stop",
            "depart_s",
            "arrive_s",
        )
    )

    earlier = days.withColumn(
        "days_back", F.expr(f"explode(sequence(0, {_MAX_LOOKBACK_DAYS}))")
    )
    dates = service_dates(calendar, calendar_dates, **seen).withColumnRenamed(
        "service_date", "began"
    )
    dated = earlier.withColumn("began", F.expr("service_date - days_back")).join(
        dates, ["feed_id", "began"]
    )
    daily = earlier.join(with_calendar, "feed_id", "left_anti").withColumn(
        "service_id", F.expr("0L")
    )
    reach = rides.groupBy(SERVICE_KEYS).agg(
        F.expr(f"max(depart_s) DIV {clock.SECONDS_PER_DAY} AS reach")
    )
    running = materialize(
        union(dated.drop("began"), daily)
        .join(reach, SERVICE_KEYS)
        .where("days_back <= reach")
    )

    types = materialize(
        running.groupBy(SERVICE_DAY_KEYS).agg(
            _set_hash("service_id", "days_back").alias("day_type")
        )
    )
    members = (
        running.join(types, SERVICE_DAY_KEYS)
        .select(*SERVICE_KEYS, "day_type", "days_back")
        .distinct()
    )
    times = {
        name: F.col(name) - F.col("days_back") * clock.SECONDS_PER_DAY
        for name in ("depart_s", "arrive_s")
    }
    vehicle = {"trip_id": F.concat_ws("/", "days_back", "service_id", "trip_id")}
    return types, rides.join(members, SERVICE_KEYS).withColumns(times | vehicle).where(
        "depart_s >= 0"
    )


def summarize_daily_service(
    rides: DataFrame, dates: DataFrame, trip_services: DataFrame
) -> DataFrame:
    """Each feed's trips, rides, stops and hours on every day from its first to its last with a running trip.

    ``dates`` are the ``service_dates``. Trips with the same set of services form a *bundle*, which runs as one.
    """
    bundle = ["feed_id", "bundle"]
    links = trip_services.dropna().distinct()
    bundles = materialize(
        links.groupBy(TRIP_KEYS).agg(_set_hash("service_id").alias("bundle"))
    )
    rides = materialize(rides.join(hint_shuffle_hash(bundles), TRIP_KEYS))
    totals = materialize(
        rides.groupBy(bundle).agg(
            F.count_distinct("trip_id").alias("n_trips"),
            F.count("*").alias("n_rides"),
            F.expr("sum(arrive_s - depart_s) AS vehicle_s"),
            F.min("depart_s").alias("first_s"),
            F.max("arrive_s").alias("last_s"),
        )
    )
    services = (
        links.join(hint_shuffle_hash(bundles), TRIP_KEYS)
        .select(*bundle, "service_id")
        .distinct()
    )
    services = services.join(hint_shuffle_hash(totals.select(bundle)), bundle)
    # Size estimates do not see the dates into which a calendar is expanded.
    running = materialize(
        services.join(dates.hint("merge"), SERVICE_KEYS)
        .select(*SERVICE_DAY_KEYS, "bundle")
        .distinct()
    )
    types = materialize(
        running.groupBy(SERVICE_DAY_KEYS).agg(_set_hash("bundle").alias("day_type"))
    )
    members = (
        running.join(hint_shuffle_hash(types), SERVICE_DAY_KEYS)
        .select(*DAY_TYPE_KEYS, "bundle")
        .distinct()
    )

    sums = ["n_trips", "n_rides", "vehicle_s"]
    per_type = (
        members.join(hint_shuffle_hash(totals), bundle)
        .groupBy(DAY_TYPE_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
        )
    )
    stops = (
        rides.selectExpr(*bundle, "explode(array(from_stop, to_stop)) AS stop_id")
        .distinct()
        .hint("merge")
    )
    n_stops = (
        members.join(stops, bundle)
        .groupBy(DAY_TYPE_KEYS)
        .agg(F.count_distinct("stop_id").alias("n_stops"))
    )
    return (
        types.groupBy("feed_id")
        .agg(
            F.expr(
                "explode(sequence(unix_date(min(service_date)), unix_date(max(service_date)))) AS day"
            )
        )
        .select("feed_id", F.date_from_unix_date("day").alias("service_date"))
        .join(
            hint_shuffle_hash(
                types.join(
                    hint_shuffle_hash(per_type.join(n_stops, DAY_TYPE_KEYS)),
                    DAY_TYPE_KEYS,
                )
            ),
            SERVICE_DAY_KEYS,
            "left",
        )
        .fillna(0, [*sums, "n_stops"])
        .select(
            *SERVICE_DAY_KEYS,
            "n_trips",
            "n_rides",
            "n_stops",
            "vehicle_s",
            "first_s",
            "last_s",
        )
    )
