"""Export filters and monthly aggregations for the metered consumption data mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from penstock.functions.dates import (
    is_blank,
    month_index,
    truncate_to_month,
    parse_date,
    resolve_ref_date,
)
from penstock.functions.times import date_literal
from penstock.functions.values import finite_or_null, is_finite
from penstock.scaling.joins import lookup_join
from penstock.schemas import CONSUMPTION, CONSUMPTION_FILE


def filter_by_ref_date(consumption: DataFrame, ref_date: date | Column) -> DataFrame:
    """Filter to an exact reference date. Interim loads later in the month do not match the 1st."""
    return consumption.filter(
        col("ref_date")
        == (date_literal(ref_date) if isinstance(ref_date, date) else ref_date)
    )


def select_export_columns(consumption: DataFrame) -> DataFrame:
    """Select the export columns in the order the downstream system expects."""
    return consumption.select(CONSUMPTION_FILE.schema.names)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``ref_date`` (null if ``month_text`` is invalid) and a ``defaulted`` flag to each request."""
    month_text = col("month_text")
    return requests.withColumns(
        {
            "ref_date": resolve_ref_date(month_text, col("requested_at")),
            "defaulted": is_blank(month_text),
        }
    )


def filter_by_requests(consumption: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to the reference dates of valid requests. Repeated requests do not duplicate rows."""
    return lookup_join(
        consumption,
        resolve_requests(requests).select("ref_date").distinct(),
        ["ref_date"],
        "semi",
    )


def filter_by_explicit_dates(consumption: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to dates requested explicitly as year-month-day (with an optional time) or day/month/year."""
    dates = requests.select(
        parse_date(col("month_text"), months=False).alias("ref_date")
    )
    return lookup_join(consumption, dates.distinct(), ["ref_date"], "semi")


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests whose ``month_text`` has an unsupported format or is not a valid calendar date."""
    return (
        resolve_requests(requests)
        .filter(col("ref_date").isNull())
        .select(requests.columns)
    )


def get_request_status(requests: DataFrame, consumption: DataFrame) -> DataFrame:
    """Return each request with its date, that date's ``row_count``, and a status: ``invalid``, ``empty`` or ``ready``."""
    row_counts = consumption.groupBy("ref_date").count()
    status = (
        when(col("ref_date").isNull(), "invalid")
        .when(col("count").isNull(), "empty")
        .otherwise("ready")
    )
    # Safe to broadcast: there is only one row per date.
    return (
        resolve_requests(requests)
        .join(broadcast(row_counts), "ref_date", "left")
        .select(
            "request_id",
            "month_text",
            "ref_date",
            "defaulted",
            coalesce("count", lit(0)).alias("row_count"),
            status.alias("status"),
        )
    )


def total_aggs() -> list[Column]:
    """Return sum expressions for value, profit and connections. A bigint overflow yields null instead of an error."""
    return [
        F.sum("value").alias("total_value"),
        F.sum("profit").alias("total_profit"),
        F.sum(col("connections").cast("decimal(28,0)"))
        .try_cast("bigint")
        .alias("total_connections"),
    ]


def summarize_by_month(consumption: DataFrame) -> DataFrame:
    """Compute monthly totals and ratios, dropping exact duplicates and treating non-finite values as null."""
    value = col("value")
    profit = col("profit")
    connections = col("connections").cast("double")
    cleaned_df = _deduplicate_consumption(consumption).withColumns(
        {"value": finite_or_null(value), "profit": finite_or_null(profit)}
    )

    def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
        is_valid = numerator.isNotNull() & (denominator > 0)
        return try_divide(
            F.sum(when(is_valid, numerator)), F.sum(when(is_valid, denominator))
        )

    return cleaned_df.groupBy("month").agg(
        count("*").alias("row_count"),
        count_distinct("tag").alias("tag_count"),
        *total_aggs(),
        ratio_of_sums(value, connections).alias("value_per_connection"),
        ratio_of_sums(profit, value).alias("profit_per_m3"),
    )


def compute_monthly_usage(consumption: DataFrame) -> DataFrame:
    """Sum finite values into ``used_m3`` per ``tag`` and ``month``, after dropping exact duplicates."""
    cleaned_df = _deduplicate_consumption(
        consumption.filter(col("tag").isNotNull() & is_finite(col("value")))
    )
    return cleaned_df.groupBy("tag", "month").agg(F.sum("value").alias("used_m3"))


def compute_tag_changes(consumption: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year usage ratios per tag, filling gaps with rows flagged ``missing``."""
    month_idx = month_index("month")
    months_ahead = (
        lead(month_idx).over(Window.partitionBy("tag").orderBy("month")) - month_idx
    )
    offset = col("offset")
    gap_filled_usage = (
        compute_monthly_usage(consumption)
        .withColumn("months_ahead", coalesce(months_ahead, lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("months_ahead") - 1)))
        .select(
            "tag",
            add_months("month", offset).alias("month"),
            (offset > 0).alias("missing"),
            when(offset == 0, col("used_m3")).alias("used_m3"),
        )
    )
    tag_window = Window.partitionBy("tag").orderBy("month")
    return gap_filled_usage.withColumns(
        {
            "month_ratio": try_divide("used_m3", lag("used_m3", 1).over(tag_window)),
            "year_ratio": try_divide("used_m3", lag("used_m3", 12).over(tag_window)),
        }
    )


def get_top_tags(consumption: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` tags by usage, with their ``share`` of the monthly total.

    Spark keeps only the top rows of each partition before shuffling for the ranking.
    """
    monthly_usage = compute_monthly_usage(consumption)
    rank = row_number().over(
        Window.partitionBy("month").orderBy(desc("used_m3"), "tag")
    )
    top_tags = monthly_usage.withColumn("rank", rank).filter(col("rank") <= top_n)
    return top_tags.join(
        monthly_usage.groupBy("month").agg(F.sum("used_m3").alias("all_m3")), "month"
    ).select(
        "month",
        "rank",
        "tag",
        "used_m3",
        try_divide("used_m3", "all_m3").alias("share"),
    )


def _deduplicate_consumption(consumption: DataFrame) -> DataFrame:
    dated_df = consumption.filter(col("ref_date").isNotNull()).select(CONSUMPTION.names)
    return dated_df.distinct().withColumn("month", truncate_to_month("ref_date"))
