"""Monthly cost roll-ups from service-level cost facts.

Every measure has its own unit column. A sum only adds amounts whose unit is exactly ``USD``,
so usage quantities of different units never mix; NULL amounts are skipped, and a sum with no
amount to add is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.time import utc_date

CURRENCY = "USD"


def usd_sum(measure: str) -> Column:
    """Sum of ``<measure>_amount`` over rows whose ``<measure>_unit`` is exactly USD."""
    return F.sum(F.when(F.col(f"{measure}_unit") == CURRENCY, F.col(f"{measure}_amount"))).alias(measure)


def monthly_cost_by_region(costs: DataFrame) -> DataFrame:
    """Monthly USD costs per connection and region (NULL region is its own group)."""
    out = costs.groupBy("sp_connection_name", "region", "period_start").agg(
        F.max("period_end").alias("period_end"),
        F.coalesce(F.bool_or("estimated"), F.lit(False)).alias("estimated"),
        usd_sum("unblended_cost"),
        usd_sum("net_unblended_cost"),
        usd_sum("amortized_cost"),
    )
    return out.select(
        F.col("sp_connection_name").alias("profile_discovery"), "region", "period_start", "period_end",
        "estimated", "unblended_cost", "net_unblended_cost", "amortized_cost",
    )


def monthly_cost_by_service(costs: DataFrame) -> DataFrame:
    """Monthly USD unblended cost, accounts and usage types per service."""
    return costs.groupBy("service", "period_start").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("usage_type").alias("usage_types"),
        usd_sum("unblended_cost"),
    )


def cost_by_account_month(costs: DataFrame) -> DataFrame:
    """Monthly USD unblended and amortized cost per account with the change from the month before.

    The change is NULL when the previous calendar month has no row for the account. The window
    runs over the already aggregated months, a dozen rows per account, however skewed the raw
    costs are.
    """
    monthly = costs.groupBy("account_id", "period_start").agg(usd_sum("unblended_cost"), usd_sum("amortized_cost"))
    w = Window.partitionBy("account_id").orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    prev_cost = F.lag("unblended_cost").over(w)
    follows = utc_date(prev_start) == F.add_months(utc_date("period_start"), -1)
    return monthly.select(
        "account_id", "period_start", "unblended_cost", "amortized_cost",
        F.when(follows, F.col("unblended_cost") - prev_cost).alias("change"),
    )


def service_cost_share(costs: DataFrame) -> DataFrame:
    """Each service's USD unblended cost per account and month and its share of the account's month.

    The share is NULL when the account's month sums to zero or has no USD amount. The window
    runs over the already aggregated services of one account and month.
    """
    per_service = costs.groupBy("account_id", "period_start", "service").agg(usd_sum("unblended_cost"))
    month_total = F.sum("unblended_cost").over(Window.partitionBy("account_id", "period_start"))
    return per_service.select(
        "account_id", "period_start", "service", "unblended_cost",
        F.when(month_total != 0, F.col("unblended_cost") / month_total).alias("share"),
    )


def cost_change_drivers(costs: DataFrame) -> DataFrame:
    """Why a bill changed from one month to the next, per account, service and usage type.

    Each month is compared with the calendar month before it wherever either has a row. The change
    splits into what more or less usage cost at the old price and the rest, which the price explains.
    A month without a row costs 0; an amount in another unit than USD is not known. Both effects are
    NULL unless both months have a known cost and a positive quantity of the same unit.
    """
    keys = ["account_id", "service", "usage_type", "month"]
    facts = costs.select(
        *keys[:3], utc_date("period_start").alias("month"),
        F.when(F.col("unblended_cost_unit") == "USD", F.col("unblended_cost_amount")).alias("cost"),
        F.when(F.col("usage_quantity_amount") > 0, F.col("usage_quantity_amount")).alias("quantity"),
        F.col("usage_quantity_unit").alias("unit"),
    ).distinct()
    now = facts.select(*keys, F.struct("cost", "quantity", "unit").alias("now"))
    before = facts.select(*keys[:3], F.add_months("month", 1).alias("month"), F.struct("cost", "quantity", "unit").alias("before"))
    first, last = (facts.agg(f("month")).scalar() for f in (F.min, F.max))
    both = now.join(before, keys, "full_outer").filter((F.col("month") > first) & (F.col("month") <= last))
    cost, previous = (F.when(F.col(m).isNull(), 0.0).otherwise(F.col(f"{m}.cost")) for m in ("now", "before"))
    growth = F.when(F.col("now.unit") == F.col("before.unit"), F.col("now.quantity") / F.col("before.quantity") - 1)
    # A missing month has no quantity, so both effects are NULL then.
    usage = F.when(cost.isNotNull(), previous * growth)
    return both.select(
        *keys[:3], F.timestamp_seconds(F.unix_date("month").cast("long") * 86400).alias("period_start"),
        *[
            value.cast("decimal(20,2)").alias(name)
            for name, value in (
                ("previous_cost", previous), ("cost", cost), ("change", cost - previous),
                ("usage_effect", usage), ("price_effect", cost - previous - usage),
            )
        ],
    )


# Usage types that bill GiB-months of block storage: "<region code>-VolumeUsage[.<suffix>]".
VOLUME_USAGE = r"VolumeUsage(\.[A-Za-z0-9]+)?$"
# Billing suffixes that differ from the volume type names: no suffix is magnetic ("standard"),
# ".piops" is provisioned-IOPS io1; every other suffix is the volume type itself.
VOLUME_USAGE_TYPES = {"": "standard", "piops": "io1"}
STORAGE_UNIT = "GB-Mo"


def volume_type_of_usage(col: Column | str) -> Column:
    """The volume type a storage usage type bills (``USE1-VolumeUsage.gp3`` is ``gp3``), else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    suffix = F.regexp_extract(c, VOLUME_USAGE, 1).substr(2, 64)
    mapped = F.coalesce(
        *[F.when(suffix == k, F.lit(v)) for k, v in VOLUME_USAGE_TYPES.items()], suffix
    )
    return F.when(c.rlike(VOLUME_USAGE), mapped)


def volume_storage_rates(costs: DataFrame) -> DataFrame:
    """USD per GiB-month for each account, region and volume type, from its newest billed month.

    A month's rate is its USD unblended cost over its GiB-months of that volume type. Only months
    in which both sums are positive count, so a month of credits alone gives no rate. Columns:
    ``account_id, region, volume_type, rate_month, usd_per_gb_month``.
    """
    billed = costs.filter(F.col("usage_quantity_unit") == STORAGE_UNIT).select(
        "account_id", "region", volume_type_of_usage("usage_type").alias("volume_type"), "period_start",
        F.col("usage_quantity_amount").alias("gb_months"),
        F.when(F.col("unblended_cost_unit") == CURRENCY, F.col("unblended_cost_amount")).alias("usd"),
    ).filter(F.col("volume_type").isNotNull())
    monthly = billed.groupBy("account_id", "region", "volume_type", "period_start").agg(
        F.sum("gb_months").alias("gb_months"), F.sum("usd").alias("usd")
    ).filter((F.col("gb_months") > 0) & (F.col("usd") > 0))
    newest = monthly.groupBy("account_id", "region", "volume_type").agg(
        F.max(F.struct("period_start", "usd", "gb_months")).alias("m")
    )
    return newest.select(
        "account_id", "region", "volume_type", F.col("m.period_start").alias("rate_month"),
        (F.col("m.usd") / F.col("m.gb_months")).alias("usd_per_gb_month"),
    )


def unattached_volume_cost(unattached: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly USD that unattached volumes cost, per account, region and volume type.

    ``unattached`` holds one row per unattached volume (``account_id, region, volume_type,
    size``). Its GiB are priced at the rate of the same account, region and type; with no billed
    month for them, rate and cost are NULL. Both sides are aggregated to one row per group before
    they meet.
    """
    per = unattached.groupBy("account_id", "region", "volume_type").agg(
        F.count(F.lit(1)).alias("volumes"), F.sum("size").cast("long").alias("size_gb")
    )
    priced = per.join(volume_storage_rates(costs), ["account_id", "region", "volume_type"], "left")
    return priced.select(
        "account_id", "region", "volume_type", "volumes", "size_gb", "rate_month", "usd_per_gb_month",
        (F.col("size_gb") * F.col("usd_per_gb_month")).alias("monthly_cost"),
    )
