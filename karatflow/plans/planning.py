"""Plans for casting and buying: lots of work orders, orders expected per metal, and demand per style."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.functions import codes, dates
from karatflow.functions.karat import strip_space
from karatflow.operators import enrich, rollup
from karatflow.operators.casting import casting_lots
from karatflow.operators.components import connected_components
from karatflow.plans.orders import work_orders
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import store, tables

HALF_LIFE = 12  # months after which a month counts half in a forecast


def _castable(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    """Work orders with their metal, tone, production date and the grams of metal they need."""
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), ["item_id", "target_date", "min_wt", "max_wt"], profile)
    weight = lambda c: F.bround(F.when(rollup.read_weight(F.col(c)) >= 0, rollup.read_weight(F.col(c))), 4).try_cast(rollup.WEIGHT)
    return w.select("batch_id", "wo_srl", codes.metal(F.col("item_id"), profile).alias("metal"), codes.tone(F.col("item_id"), profile).alias("tone"),
                    F.date_sub(dates.parse_delivery_date(F.col("target_date")), profile.lead_days).alias("production_date"),
                    F.coalesce(weight("max_wt"), weight("min_wt"), F.lit(0).cast(rollup.WEIGHT)).alias("grams"))


def plan_casting_lots(spark: SparkSession, folder: str, max_grams: int = 200, profile: Profile = DEFAULT) -> DataFrame:
    """Casting lots of one metal and tone and at most ``max_grams``, earliest production date first.

    Orders whose item code names no metal or tone can't be cast as they are; :func:`uncastable_orders` lists them.
    """
    orders = _castable(spark, folder, profile).where("metal is not null and tone is not null")
    return casting_lots(orders, max_grams)


def uncastable_orders(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders without a known metal or tone, which no casting lot holds."""
    return _castable(spark, folder, profile).where("metal is null or tone is null").select("batch_id", "wo_srl", "metal", "tone", "production_date")


def forecast_orders(spark: SparkSession, folder: str, from_month: str = "2026-08-01", months: int = 3, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders expected per metal in the months from ``from_month`` on, next to those that came.

    The forecast is the mean of all earlier months, months without orders included, in which a month counts half as
    much as one ``HALF_LIFE`` months later.  It only knows lines received before ``from_month``.
    """
    lines = tables.order_lines(spark, folder)

    def monthly(received: DataFrame) -> DataFrame:
        first = received.groupBy("batch_id").agg(F.trunc(dates.utc_date(F.min("received_at")), "month").alias("month"))
        w = rollup.roll_up_work_orders(received, ["item_id"], profile).join(first, "batch_id")
        return w.groupBy(codes.metal(F.col("item_id"), profile).alias("metal"), "month").agg(F.count("*").alias("n"))

    start, history = F.lit(from_month).cast("date"), lines.where(F.col("received_at") < dates.moment(from_month))
    span = history.agg(F.trunc(dates.utc_date(F.min("received_at")), "month").alias("first"))
    weight = lambda month: F.pow(F.lit(0.5), F.months_between(start, month) / HALF_LIFE)
    past = span.where("first is not null").select(F.explode(F.sequence("first", F.add_months(start, -1), F.expr("interval 1 month"))).alias("month"))
    whole = past.agg(F.sum(weight(F.col("month"))).alias("weights"))
    expected = monthly(history).groupBy("metal").agg(F.sum(F.col("n") * weight(F.col("month"))).alias("total")).crossJoin(F.broadcast(whole))  # one row
    wanted = expected.select("metal", (F.col("total") / F.col("weights")).alias("forecast"),
                             F.explode(F.array(*[F.add_months(start, k) for k in range(months)])).alias("month"))
    came = monthly(lines).select(F.col("metal").alias("m"), F.col("month").alias("came_in"), "n")
    return wanted.join(came, F.col("metal").eqNullSafe(F.col("m")) & (F.col("month") == F.col("came_in")), "left").select(
        "metal", "month", "forecast", F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))


def _code(text: Column) -> Column:
    """A code without surrounding white space and in lower case; null where nothing is left."""
    return F.nullif(F.lower(strip_space(text)), F.lit(""))


def demand_by_style_family(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Every code of a style with its family, all codes that mean the same style, and the orders of both.

    Codes in one row of the style master or the cross-reference mean the same style, and so do a retailer's style and
    the maker's style that it refers to.
    """
    read = lambda name: tables.read_table(spark, folder, name)
    base = read("base_styles").select(F.col("style_id").alias("reference_id"), F.col("style_code").alias("base_code"))
    pairs = (read("style_master").select("sku_no", "style_code")
             .union(read("design_xref").select("retail_design_code", "maker_design_code"))
             .union(read("party_styles").select("reference_id", "style_code").join(base, "reference_id", "full").select("style_code", "base_code")))
    pairs = store.materialize(pairs.select(_code(F.col("sku_no")).alias("a"), _code(F.col("style_code")).alias("b")).distinct(), "code_pairs")
    known = pairs.select(F.explode(F.array("a", "b")).alias("code")).where("code is not null").distinct()
    families = connected_components(pairs.where("a is not null and b is not null")).select(F.col("node").alias("code"), "root")
    rows = enrich.explode_sets(work_orders(spark, folder, profile))
    own = F.coalesce(_code(F.col("ext_item_id")), F.when(F.col("merged_set") == 0, _code(F.col("item_id"))))
    orders = rows.groupBy(own.alias("code")).agg(F.count("*").alias("orders"))
    counted = store.materialize(known.join(families, "code", "left").join(orders, "code", "left").select(
        "code", F.coalesce("root", "code").alias("family"), F.coalesce("orders", F.lit(0)).alias("orders")), "counted_codes")
    return counted.join(counted.groupBy("family").agg(F.sum("orders").alias("family_orders")), "family").select("code", "family", "orders", "family_orders")
