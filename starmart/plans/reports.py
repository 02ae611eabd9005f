"""Build dashboard datasets and write the reports and exports derived from them."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.forecasting.models import (
    METHODS,
    validate_horizon,
    validate_method,
    forecast,
    history_with_forecast,
)
from starmart.functions.text import format_kpi
from starmart.model import StarSchema
from starmart.operators import metrics
from starmart.operators.columns import decimals_to_doubles, union_with_label, union_all
from starmart.operators.ranking import top_products
from starmart.operators.selection import Selection
from starmart.operators.star_sales import (
    enrich_sales,
    matched_fact,
    selected_fact,
    with_attributes,
)
from starmart.operators.summary import breakdown, summarize, summarize_breakdowns
from starmart.runtime.scratch import materialize
from starmart.runtime.threads import run_concurrently
from starmart.sources.csv_files import read_csv, write_csv

# Report labels are in French, the language of their audience.
REVENUE_LABEL = "CA total"
AVG_BASKET_LABEL = "Panier moyen"
UNIQUE_CUSTOMERS_LABEL = "Clients uniques"
TOP_PRODUCT_LABEL = "Top produit"
TOP_CUSTOMER_LABEL = "Meilleur client"
MEAN_DISCOUNT_LABEL = "Remise moyenne"
NO_NAME_LABEL = "Aucun"


def _chart_section(
    df: DataFrame, order_by: str, label: Column, *extra_cols: str
) -> DataFrame:
    """Project a small chart dataset to `row_no`, `label`, `amount` and any `extra_cols`."""
    return df.select(
        F.row_number().over(Window.orderBy(order_by)).alias("row_no"),
        label.alias("label"),
        F.col("revenue").cast("double").alias("amount"),
        *extra_cols,
    )


def _unpivot_metrics(
    df: DataFrame, metric_specs: Sequence[tuple[Column, str]]
) -> DataFrame:
    """Unpivot a single-row DataFrame into one row per (label, amount column) pair."""
    structs = (
        F.struct(
            F.lit(row_no).alias("row_no"),
            label.alias("label"),
            F.col(amount_col).cast("double").alias("amount"),
        )
        for row_no, (label, amount_col) in enumerate(metric_specs, start=1)
    )
    return df.select(F.inline(F.array(*structs)))


@dataclass(frozen=True)
class Dashboard:
    """Data for the KPI cards and the three charts of one selection."""

    kpis: DataFrame
    months: DataFrame
    products: DataFrame
    categories: DataFrame

    def as_table(self) -> DataFrame:
        """Union the KPIs and charts, labeled by `section`, so a front end needs only one fetch."""
        metric_specs = [
            (F.lit(name), name)
            for name in ("revenue", "avg_basket", "unique_customers")
        ]
        sections = {
            "kpi": _unpivot_metrics(self.kpis, metric_specs),
            "month": _chart_section(
                self.months, "year_month", F.date_format("year_month", "yyyy-MM")
            ),
            "product": _chart_section(
                self.products, "revenue_rank", F.col("product_name")
            ),
            "category": _chart_section(
                self.categories, "category_name", F.col("category_name"), "share"
            ),
        }
        return union_with_label(sections, "section")


def _summarize_by_day_customer_and_product(fact: DataFrame) -> list[DataFrame]:
    """Compute three summaries in one pass, so names are joined to them instead of to fact rows."""
    keys = ("time_key", "customer_key", "product_key")
    summaries = materialize(summarize_breakdowns(fact, keys))
    return [breakdown(summaries, key) for key in keys]


def build_dashboard(star: StarSchema, selection: Selection = Selection()) -> Dashboard:
    """Build the KPI cards and charts for `selection` in one pass over that year's fact rows."""
    fact = selected_fact(star, selection).drop("discount")
    per_day, per_customer, per_product = _summarize_by_day_customer_and_product(fact)
    per_product = with_attributes(star, per_product, "product_name", "category_name")
    per_product_name = summarize(per_product, ["product_name"]).withColumn(
        "breakdown", F.lit("product_name")
    )
    return Dashboard(
        kpis=metrics.kpi_cards(union_all([per_product_name, per_customer])),
        months=metrics.revenue_by_month(with_attributes(star, per_day, "year_month")),
        products=top_products(per_product),
        categories=metrics.revenue_by_category(per_product),
    )


def _format_report_line(label: str, separator: str, value: Column) -> Column:
    return F.concat(F.lit(label + separator), F.coalesce(value, F.lit(NO_NAME_LABEL)))


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write a small DataFrame of numbered lines to a single text file, in order."""
    line_no_col, text_col = lines.columns[:2]
    lines.coalesce(1).sortWithinPartitions(line_no_col).select(text_col).write.mode(
        "overwrite"
    ).text(path)


def write_selection_report(
    kpis: DataFrame, out_dir: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Write a selection's single KPI row to `report_<date>.txt` and return the report lines."""
    values = {
        REVENUE_LABEL: format_kpi(F.col("revenue"), "money"),
        AVG_BASKET_LABEL: format_kpi(F.zeroifnull("avg_basket"), "money"),
        UNIQUE_CUSTOMERS_LABEL: F.col("unique_customers").cast("string"),
        TOP_PRODUCT_LABEL: F.col("top_product"),
    }
    formatted_lines = F.array(
        *(_format_report_line(label, ": ", value) for label, value in values.items())
    )
    exploded_df = materialize(kpis).select(F.posexplode(formatted_lines))
    lines = exploded_df.select(
        (F.col("pos") + 1).alias("line_no"), F.col("col").alias("report_line")
    )
    _write_lines(lines, f"{out_dir}/report_{run_date or datetime.date.today()}.txt")
    return lines


def write_kpi_report(star: StarSchema, out_dir: str) -> DataFrame:
    """Write `kpis.txt` and the yearly revenue and top-ten product CSVs, and return their union.

    Only lines with a date, customer and product are included. The fact table is scanned once.
    """
    per_day, per_customer, per_product = _summarize_by_day_customer_and_product(
        matched_fact(star)
    )
    formatted_discount = format_kpi(F.col("mean_discount_pct"), "percent")
    metric_specs = [
        (REVENUE_LABEL, format_kpi(F.col("revenue"), "money"), "revenue"),
        (TOP_CUSTOMER_LABEL, F.col("top_customer"), "top_customer_revenue"),
        (MEAN_DISCOUNT_LABEL, formatted_discount, "mean_discount_pct"),
    ]
    kpis = _unpivot_metrics(
        metrics.warehouse_kpis(with_attributes(star, per_customer, "company_name")),
        [
            (_format_report_line(label, " = ", value), amount_col)
            for label, value, amount_col in metric_specs
        ],
    )
    yearly_revenue = metrics.revenue_by_year(with_attributes(star, per_day, "year"))
    ranked_products = top_products(with_attributes(star, per_product, "product_name"))
    run_concurrently(
        star.fact.sparkSession,
        [
            partial(_write_lines, kpis, f"{out_dir}/kpis.txt"),
            partial(
                write_csv,
                decimals_to_doubles(yearly_revenue.orderBy("year")),
                f"{out_dir}/revenue_by_year.csv",
            ),
            partial(
                write_csv,
                decimals_to_doubles(ranked_products),
                f"{out_dir}/top_products.csv",
            ),
        ],
    )
    sections = {
        "kpi": kpis,
        "year": _chart_section(yearly_revenue, "year", F.col("year").cast("string")),
        "product": _chart_section(
            ranked_products, "revenue_rank", F.col("product_name")
        ),
    }
    return union_with_label(sections, "section")


def export_forecast(
    sales: DataFrame, out_dir: str, method: str = "linear", horizon: int = 12
) -> DataFrame:
    """Write the monthly revenue forecast to `forecast.csv` and read it back."""
    forecast_df = forecast(sales, method, horizon).select("year_month", "forecast")
    path = f"{out_dir}/forecast.csv"
    write_csv(forecast_df, path)
    return read_csv(sales.sparkSession, path, forecast_df.schema)


def forecast_panel(
    star: StarSchema,
    out_dir: str,
    selection: Selection | None = None,
    methods: Sequence[str] = METHODS,
    horizon: int = 12,
) -> DataFrame:
    """Return historical and forecast monthly revenue per `method`, for a selection or all sales.

    Each forecast is also written, without the history, to `forecast_<method>.csv`.
    """
    validate_horizon(horizon)
    for method in methods:
        validate_method(method)
    monthly_revenue = materialize(
        metrics.revenue_by_month(enrich_sales(star, selection))
    )

    def run_forecast(method: str) -> DataFrame:
        panel_df = materialize(history_with_forecast(monthly_revenue, method, horizon))
        forecast_df = panel_df.filter("is_forecast").selectExpr(
            "year_month", "value AS forecast"
        )
        write_csv(
            forecast_df.coalesce(1).sort("year_month"),
            f"{out_dir}/forecast_{method}.csv",
        )
        return panel_df

    panels = run_concurrently(
        monthly_revenue.sparkSession,
        (partial(run_forecast, method) for method in methods),
    )
    return union_with_label(dict(zip(methods, panels, strict=True)), "method")
