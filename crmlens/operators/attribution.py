"""Forecast attribution: were an account's forecasts created after a won close?

A forecast is *attributable* to a won deal when it is on the deal's account
and was created at or after midnight of the deal's close date; it is *not
attributable* when created strictly before. A forecast counts in full for
every won deal on its account, and a null account or creation time matches
neither side.

The report does not need the deal x forecast pairs, which explode on a key
account. Because the cutoff is a midnight, a forecast's side depends only on
its creation *day*, so forecasts are first summed per account, currency and
creation day (map-side partial aggregation flattens the hot account). The
per-deal totals are then prefix sums over those days, read at each distinct
close date of the account. Close dates of one fiscal year are at most 366 per
account, and creation days are bounded by the data's time span, so every group
after the first aggregate has a bounded size however large the tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


# The three labels of a won deal, as the report prints them.
LABEL_NO_FORECAST = "No Forecast Created"
LABEL_NEW_FORECAST = "New Forecast Created After Won Oppo"
LABEL_RECURRING = "Could be from Recurring Forecast"

TOTAL_TYPE = DecimalType(28, 2)

POINT_KEY = ["AccountId", "CloseDate"]


def forecast_day_totals(forecasts: DataFrame) -> DataFrame:
    """Per ``(AccountId, CurrencyIsoCode, day)``: forecast rows and their amount sum.

    Forecasts without account or creation time are left out; a null currency
    is its own group (it still counts towards the labels).
    """
    return (
        forecasts.where(F.col("Account__c").isNotNull() & F.col("CreatedDate").isNotNull())
        .groupBy(
            F.col("Account__c").alias("AccountId"),
            F.col("CurrencyIsoCode"),
            F.to_date("CreatedDate").alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Amount__c").cast(TOTAL_TYPE).alias("amount"))
    )


def close_points(won: DataFrame) -> DataFrame:
    """Distinct ``(AccountId, CloseDate)`` of the won deals that have an account."""
    return won.where(F.col("AccountId").isNotNull()).select(*POINT_KEY).distinct()


def close_point_sides(won: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Both sides of every close point, per forecast currency.

    One row per ``(AccountId, CloseDate, CurrencyIsoCode)`` where the account
    has forecasts in that currency (null currency included), with
    ``n_before``/``n_after`` forecast rows created before / at-or-after the
    close midnight and ``amount_before``/``amount_after`` their summed non-null
    amounts (0 when none is set). ``days`` may be given instead of
    ``forecasts``: the output of ``forecast_day_totals``, for example kept
    current by a streaming aggregation.
    """
    days = forecast_day_totals(forecasts) if days is None else days
    points = close_points(won).select(
        "AccountId",
        F.lit(None).cast("string").alias("CurrencyIsoCode"),
        F.col("CloseDate").alias("day"),
        F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast(TOTAL_TYPE).alias("amount"),
    )
    # Partitioning by account alone serves every window below and the
    # per-close-point aggregate after them, so they share one shuffle; an
    # account holds a bounded number of these rows (days x currencies + 366).
    events = (
        days.select("AccountId", "CurrencyIsoCode", "day", F.lit(1).alias("kind"), "n", "amount")
        .unionByName(points)
        .repartition("AccountId")
    )
    # Each close point is needed once per currency its account has forecasts in
    # (null currency included): the account's currency set comes from a window
    # over the same partition, at most one entry per currency.
    account = Window.partitionBy("AccountId")
    currencies = F.collect_set(F.when(F.col("kind") == 1, F.struct("CurrencyIsoCode"))).over(account)
    own = F.array(F.struct("CurrencyIsoCode"))
    has_point = F.min("kind").over(account) == 0
    events = (
        events.withColumns({"_curs": currencies, "_has_point": has_point})
        .where("_has_point")
        .select(
            "AccountId", "day", "kind", "n", "amount",
            F.explode(F.when(F.col("kind") == 0, F.col("_curs")).otherwise(own)).alias("_c"),
        )
        .withColumn("CurrencyIsoCode", F.col("_c.CurrencyIsoCode"))
        .drop("_c")
    )
    # A close point sorts before forecasts of its own day: those are attributable.
    ordered = Window.partitionBy("AccountId", "CurrencyIsoCode").orderBy("day", "kind")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = events.select(
        "AccountId",
        "CurrencyIsoCode",
        F.col("day").alias("CloseDate"),
        "kind",
        F.sum("n").over(running).alias("n_before"),
        F.sum("n").over(whole).alias("n_total"),
        F.coalesce(F.sum("amount").over(running), F.lit(0)).alias("amount_before"),
        F.coalesce(F.sum("amount").over(whole), F.lit(0)).alias("amount_total"),
    ).where(F.col("kind") == 0)
    return sums.select(
        "AccountId",
        "CloseDate",
        "CurrencyIsoCode",
        "n_before",
        (F.col("n_total") - F.col("n_before")).alias("n_after"),
        F.col("amount_before").cast(TOTAL_TYPE).alias("amount_before"),
        (F.col("amount_total") - F.col("amount_before")).cast(TOTAL_TYPE).alias("amount_after"),
    )


def label_column(n_attributable: str = "n_attributable", n_not_attributable: str = "n_not_attributable"):
    a, b = F.col(n_attributable), F.col(n_not_attributable)
    return (
        F.when(F.coalesce(a, F.lit(0)) == 0, F.lit(LABEL_NO_FORECAST))
        .when(F.coalesce(b, F.lit(0)) == 0, F.lit(LABEL_NEW_FORECAST))
        .otherwise(F.lit(LABEL_RECURRING))
    )


def point_summary(sides: DataFrame) -> DataFrame:
    """One row per close point with its label counts and per-currency totals.

    ``attributable`` and ``not_attributable`` are arrays of
    ``struct(currency, n, amount)`` for the named currencies present on each
    side, and ``per_currency`` pairs both sides per currency. The arrays have
    at most one entry per currency, so the row stays small however many
    forecasts the account has; everything the reports need comes from this
    single aggregate.
    """
    named = F.col("CurrencyIsoCode").isNotNull()
    after, before = F.col("n_after") > 0, F.col("n_before") > 0
    return sides.groupBy(*POINT_KEY).agg(
        F.sum("n_after").alias("n_attributable"),
        F.sum("n_before").alias("n_not_attributable"),
        F.array_sort(
            F.collect_list(
                F.when(named & after, F.struct(F.col("CurrencyIsoCode").alias("currency"), F.col("n_after").alias("n"),
                                               F.col("amount_after").alias("amount")))
            )
        ).alias("attributable"),
        F.array_sort(
            F.collect_list(
                F.when(named & before, F.struct(F.col("CurrencyIsoCode").alias("currency"), F.col("n_before").alias("n"),
                                                F.col("amount_before").alias("amount")))
            )
        ).alias("not_attributable"),
        F.array_sort(
            F.collect_list(
                F.when(
                    named & (after | before),
                    F.struct(
                        F.col("CurrencyIsoCode").alias("currency"),
                        F.when(after, F.col("amount_after")).alias("attributable"),
                        F.when(before, F.col("amount_before")).alias("not_attributable"),
                    ),
                )
            )
        ).alias("per_currency"),
    )


def summarised_deals(won: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Won deals with their close point's summary, counts and ``Forecast_Type``.

    Deals without account (or without forecasts) get zero counts, empty
    arrays and the no-forecast label.
    """
    summary = point_summary(close_point_sides(won, forecasts, days))
    joined = won.join(summary, POINT_KEY, "left")
    return joined.withColumns(
        {
            "n_attributable": F.coalesce(F.col("n_attributable"), F.lit(0).cast("long")),
            "n_not_attributable": F.coalesce(F.col("n_not_attributable"), F.lit(0).cast("long")),
            "attributable": F.coalesce(F.col("attributable"), F.array()),
            "not_attributable": F.coalesce(F.col("not_attributable"), F.array()),
            "per_currency": F.coalesce(F.col("per_currency"), F.array()),
        }
    ).withColumn("Forecast_Type", label_column())


def deal_labels(won: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Won deals with ``n_attributable``, ``n_not_attributable`` and ``Forecast_Type``."""
    return summarised_deals(won, forecasts, days).drop("attributable", "not_attributable", "per_currency")


def attribution_rows(won: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Won deals with their label and the cross product of both sides' currency totals.

    A deal gets ``max(a,1) * max(b,1)`` rows for ``a`` attributable and ``b``
    not-attributable currency totals: totals are per forecast currency, but
    both sides are matched on the deal alone, and the currencies are not kept.
    A side without totals contributes one null. Adds ``Forecast_Type``,
    ``Attributable_Forecasts`` and ``Not_Attributable_Forecasts`` to ``won``.
    """
    deals = summarised_deals(won, forecasts, days)
    rows = deals.withColumn("_a", F.explode_outer("attributable")).withColumn("_b", F.explode_outer("not_attributable"))
    return rows.withColumns(
        {"Attributable_Forecasts": F.col("_a.amount"), "Not_Attributable_Forecasts": F.col("_b.amount")}
    ).drop("_a", "_b", "attributable", "not_attributable", "per_currency")


def attribution_by_currency(won: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """One labelled row per won deal and forecast currency met on either side.

    ``Attributable_Forecasts`` / ``Not_Attributable_Forecasts`` are null when
    that side lacks the currency; a deal with no named currency gets one row
    with null currency and totals.
    """
    deals = summarised_deals(won, forecasts, days).withColumn("_c", F.explode_outer("per_currency"))
    return deals.withColumns(
        {
            "Forecast_Currency": F.col("_c.currency"),
            "Attributable_Forecasts": F.col("_c.attributable"),
            "Not_Attributable_Forecasts": F.col("_c.not_attributable"),
        }
    ).drop("_c", "attributable", "not_attributable", "per_currency")


def _pairs(won: DataFrame, forecasts: DataFrame, attributable: bool) -> DataFrame:
    deals = won.where(F.col("AccountId").isNotNull()).select(
        F.col("Id").alias("OpportunityId"), "AccountId", F.col("CloseDate").cast("timestamp_ntz").alias("_close_ts")
    )
    fc = forecasts.where(F.col("Account__c").isNotNull() & F.col("CreatedDate").isNotNull())
    side = F.col("CreatedDate") >= F.col("_close_ts") if attributable else F.col("CreatedDate") < F.col("_close_ts")
    # A plain equi-join: adaptive execution splits the partitions of accounts with very many forecasts.
    return fc.join(deals, (F.col("Account__c") == F.col("AccountId")) & side).drop("AccountId", "_close_ts")


def attributable_pairs(won: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every (won deal, forecast) pair with the forecast created at or after the close midnight."""
    return _pairs(won, forecasts, True)


def not_attributable_pairs(won: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every (won deal, forecast) pair on one account with the forecast created before the close."""
    return _pairs(won, forecasts, False)


def side_currency_counts(won: DataFrame, forecasts: DataFrame | None) -> DataFrame:
    """Won deals with the number of named currencies on each side."""
    deals = summarised_deals(won, forecasts)
    return deals.withColumns(
        {
            "attributable_currencies": F.size("attributable").cast("long"),
            "not_attributable_currencies": F.size("not_attributable").cast("long"),
        }
    )


def attributable_currencies(won: DataFrame, forecasts: DataFrame | None) -> DataFrame:
    """Won deals with one row per named attributable currency.

    Adds ``forecast_currency``, ``n_forecasts`` and ``forecast_amount``.
    """
    deals = summarised_deals(won, forecasts).withColumn("_a", F.explode("attributable"))
    return deals.withColumns(
        {
            "forecast_currency": F.col("_a.currency"),
            "n_forecasts": F.col("_a.n"),
            "forecast_amount": F.col("_a.amount"),
        }
    ).drop("_a", "attributable", "not_attributable", "per_currency")


def first_attributable(won: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per close point with an attributable forecast: the first one's time and ties at it.

    Forecasts are reduced to one row per account and creation day (first time
    of the day and how many forecasts share it); the first day on or after each
    close is then found by running through the account's days from the last one back.
    """
    fc = forecasts.where(F.col("Account__c").isNotNull() & F.col("CreatedDate").isNotNull())
    per_time = fc.groupBy(F.col("Account__c").alias("AccountId"), "CreatedDate").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_time.groupBy("AccountId", F.to_date("CreatedDate").alias("day")).agg(
        F.min("CreatedDate").alias("first_at"), F.min_by("n", "CreatedDate").alias("n_first")
    )
    points = close_points(won).select("AccountId", F.col("CloseDate").alias("day"), F.lit(0).alias("kind"))
    events = per_day.select(
        "AccountId", "day", F.lit(1).alias("kind"), F.struct("first_at", "n_first").alias("hit")
    ).unionByName(points.withColumn("hit", F.lit(None).cast("struct<first_at:timestamp_ntz,n_first:bigint>")))
    ahead = (
        Window.partitionBy("AccountId")
        .orderBy(F.desc("day"), F.desc("kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = events.select(
        "AccountId", F.col("day").alias("CloseDate"), "kind", F.last("hit", ignorenulls=True).over(ahead).alias("hit")
    )
    return found.where((F.col("kind") == 0) & F.col("hit").isNotNull()).select(
        *POINT_KEY, F.col("hit.first_at").alias("first_forecast_at"), F.col("hit.n_first").alias("n_same_time")
    )


def forecasts_before(points: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Per ``(AccountId, CloseDate)`` point: forecast rows created before its midnight, all currencies."""
    sides = close_point_sides(points, forecasts, days)
    return sides.groupBy(*POINT_KEY).agg(F.sum("n_before").alias("n_before"))


def labels_at_cutoffs(won: DataFrame, forecasts: DataFrame, cutoffs: list) -> DataFrame:
    """Each won deal's label as it stood at each cutoff, for deals closed before it.

    ``cutoffs`` are dates; at a cutoff only forecasts created before its
    midnight are known. Returns ``(cutoff, Id, n_attributable,
    n_not_attributable, Forecast_Type)``. Cutoff points are generated per
    account with an explode of the (short) cutoff list, and both kinds of
    points go through the same bounded prefix sums as the report.
    """
    dates = F.array(*[F.lit(c) for c in cutoffs])
    accounts = won.where(F.col("AccountId").isNotNull()).select("AccountId").distinct()
    cut_points = accounts.select("AccountId", F.explode(dates).alias("CloseDate"))
    at_close = forecasts_before(won, forecasts).withColumnRenamed("n_before", "_n_close")
    at_cut = forecasts_before(cut_points, forecasts).select(
        "AccountId", F.col("CloseDate").alias("cutoff"), F.col("n_before").alias("_n_cut")
    )
    deals = won.select("Id", "AccountId", "CloseDate", F.explode(dates).alias("cutoff")).where(
        F.col("CloseDate") < F.col("cutoff")
    )
    joined = deals.join(at_close, POINT_KEY, "left").join(at_cut, ["AccountId", "cutoff"], "left")
    n_close = F.coalesce(F.col("_n_close"), F.lit(0)).cast("long")
    n_cut = F.coalesce(F.col("_n_cut"), F.lit(0)).cast("long")
    return joined.select(
        "cutoff", "Id", (n_cut - n_close).alias("n_attributable"), n_close.alias("n_not_attributable")
    ).withColumn("Forecast_Type", label_column())
