"""Jobs over export snapshots: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding ``clientes.parquet``, ``proveedores.parquet``,
``transacciones.parquet`` and ``export_files.parquet``.  Each job reads what
it needs, applies the staging rules where the question is about staged
values, and returns the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.functions.rules import LITERAL_RULES
from tidelake.functions.text import results_as_text as _as_text
from tidelake.operators import clients as cl
from tidelake.operators import entities as en
from tidelake.operators import lake_queries as lq
from tidelake.operators import forecast as fc
from tidelake.operators import models as md
from tidelake.operators import names as nm
from tidelake.operators import quality as qa
from tidelake.operators import sketches as sk
from tidelake.operators import trade as tr
from tidelake.plans import ledger as ld
from tidelake.plans import master as ms
from tidelake.plans import star as sr
from tidelake.session import work_folder
from tidelake.sources import inbox as ib
from tidelake.sources.tables import read_table, staged_table

ENTITIES = ("clientes", "proveedores", "transacciones")

# Parameters of the jobs that need one.
ID_TYPE = "CC"
KIND = "venta"
TOTALS_DAY = "2024-03-31"
DIFF_OLD_DAY = "2024-02-29"
DIFF_NEW_DAY = "2024-03-31"


def _tx(spark, root):
    return staged_table(spark, root, "transacciones")


def _cl(spark, root):
    return staged_table(spark, root, "clientes")


def _pv(spark, root):
    return staged_table(spark, root, "proveedores")


# The lake queries.
def clients_by_id_type(spark: SparkSession, root: str) -> DataFrame:
    return lq.clients_by_id_type(_cl(spark, root), ID_TYPE)


def clients_by_id_type_literal(spark: SparkSession, root: str) -> DataFrame:
    return lq.clients_by_id_type(staged_table(spark, root, "clientes", LITERAL_RULES), ID_TYPE)


def transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    return lq.transaction_totals(_tx(spark, root))


def transaction_totals_for_day(spark: SparkSession, root: str) -> DataFrame:
    return lq.transaction_totals_for_day(_tx(spark, root), TOTALS_DAY)


def transactions_of_type(spark: SparkSession, root: str) -> DataFrame:
    return lq.transactions_of_type(_tx(spark, root), KIND)


def sales_with_clients(spark: SparkSession, root: str) -> DataFrame:
    return lq.sales_with_clients(_tx(spark, root), _cl(spark, root))


def sales_with_latest_clients(spark: SparkSession, root: str) -> DataFrame:
    return lq.sales_with_latest_clients(_tx(spark, root), _cl(spark, root))


def results_as_text(spark: SparkSession, root: str) -> DataFrame:
    return _as_text(clients_by_id_type(spark, root))


# Trade reports.
def sales_by_client(spark: SparkSession, root: str) -> DataFrame:
    return tr.sales_by_client(_tx(spark, root))


def purchases_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    return tr.purchases_by_supplier(_tx(spark, root))


def energy_mix(spark: SparkSession, root: str) -> DataFrame:
    return tr.energy_mix(_tx(spark, root))


def energy_balance_by_load(spark: SparkSession, root: str) -> DataFrame:
    return tr.energy_balance_by_load(_tx(spark, root))


def running_energy_position(spark: SparkSession, root: str) -> DataFrame:
    return tr.running_energy_position(_tx(spark, root))


def margin_by_energy(spark: SparkSession, root: str) -> DataFrame:
    return tr.margin_by_energy(_tx(spark, root))


def daily_trade_summary(spark: SparkSession, root: str) -> DataFrame:
    return tr.daily_trade_summary(_tx(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    return tr.top_clients(_tx(spark, root), 100)


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    return tr.sales_by_city(_tx(spark, root), _cl(spark, root))


def client_rank_in_city(spark: SparkSession, root: str) -> DataFrame:
    return tr.client_rank_in_city(_tx(spark, root), _cl(spark, root), 3)


def sales_rollup_city_energy(spark: SparkSession, root: str) -> DataFrame:
    return tr.sales_rollup_city_energy(_tx(spark, root), _cl(spark, root))


def monthly_energy_trade(spark: SparkSession, root: str) -> DataFrame:
    return tr.monthly_energy_trade(_tx(spark, root))


def suppliers_by_energy(spark: SparkSession, root: str) -> DataFrame:
    return tr.suppliers_by_energy(_pv(spark, root))


def id_type_mix_by_load(spark: SparkSession, root: str) -> DataFrame:
    return tr.id_type_mix_by_load(_cl(spark, root))


# Data quality.
def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.load_row_counts({e: read_table(spark, root, e) for e in ENTITIES})


def duplicate_rows_in_load(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_rows_in_load(read_table(spark, root, "transacciones"))


def resent_transactions(spark: SparkSession, root: str) -> DataFrame:
    return qa.resent_transactions(read_table(spark, root, "transacciones"))


def unmatched_sales(spark: SparkSession, root: str) -> DataFrame:
    return qa.unmatched_sales(_tx(spark, root), read_table(spark, root, "clientes"))


def unmatched_purchases(spark: SparkSession, root: str) -> DataFrame:
    return qa.unmatched_purchases(_tx(spark, root), read_table(spark, root, "proveedores"))


def homonym_clients(spark: SparkSession, root: str) -> DataFrame:
    return qa.homonym_clients(_cl(spark, root))


def category_spellings(spark: SparkSession, root: str) -> DataFrame:
    return qa.category_spellings(read_table(spark, root, "proveedores"), read_table(spark, root, "transacciones"))


def nonnumeric_ids(spark: SparkSession, root: str) -> DataFrame:
    return qa.nonnumeric_ids(_cl(spark, root))


def missing_load_days(spark: SparkSession, root: str) -> DataFrame:
    return qa.missing_load_days({e: read_table(spark, root, e) for e in ENTITIES})


def quarantine_bad_measures(spark: SparkSession, root: str) -> DataFrame:
    """Bad-measure rows, written to a quarantine folder per load day while all rows are staged, and read back."""
    from tidelake.functions.rules import standardize
    from tidelake.plans.staging import read_quarantine, write_quarantine
    from tidelake.sources.staged import replace_load_partitions

    folder = work_folder(spark, "quarantine")
    rows = read_table(spark, root, "transacciones")
    days = [r[0] for r in rows.select("load_date").distinct().collect()]
    write_quarantine(rows, f"{folder}/quarantine", days)
    replace_load_partitions(standardize(rows), f"{folder}/staged/transacciones", days, count_rows=False)
    return read_quarantine(spark, f"{folder}/quarantine")


def distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    return qa.distinct_transactions(_tx(spark, root))


def sales_without_price(spark: SparkSession, root: str) -> DataFrame:
    return qa.sales_without_price(_tx(spark, root))


def heavy_entities(spark: SparkSession, root: str) -> DataFrame:
    return qa.heavy_entities(read_table(spark, root, "transacciones"))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_volume_anomalies(read_table(spark, root, "transacciones"))


# Client and supplier master data.
def latest_clients(spark: SparkSession, root: str) -> DataFrame:
    return cl.latest_clients(_cl(spark, root))


def client_history(spark: SparkSession, root: str) -> DataFrame:
    return cl.client_history(_cl(spark, root))


def client_load_diff(spark: SparkSession, root: str) -> DataFrame:
    return cl.client_load_diff(_cl(spark, root), DIFF_OLD_DAY, DIFF_NEW_DAY)


def latest_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return cl.latest_suppliers(_pv(spark, root))


def supplier_energy_changes(spark: SparkSession, root: str) -> DataFrame:
    return cl.supplier_energy_changes(_pv(spark, root))


def resolve_client_entities(spark: SparkSession, root: str) -> DataFrame:
    return en.resolve_client_entities(read_table(spark, root, "clientes"))


def repair_sale_names(spark: SparkSession, root: str) -> DataFrame:
    return nm.repair_sale_names(_tx(spark, root), _cl(spark, root))


# Sketches and models.
def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_price_quantiles(_tx(spark, root))


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct_buyers(_tx(spark, root))


def volume_price_regression(spark: SparkSession, root: str) -> DataFrame:
    return md.volume_price_regression(_tx(spark, root))


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    return md.client_segments(_tx(spark, root))


def client_segments_profile(spark: SparkSession, root: str) -> DataFrame:
    return md.client_segments_profile(_tx(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the last 14 load days beside what was sold; the next 14 days go to a table in a new work folder."""
    sales = _tx(spark, root)
    fc.forecast_next_days(sales).write.parquet(f"{work_folder(spark, 'demand-forecast')}/next_days")
    return fc.forecast_held_out_days(sales)


# Inbox listings.
def route_exports(spark: SparkSession, root: str) -> DataFrame:
    return ib.route_exports(read_table(spark, root, "export_files"))


def landing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ib.landing_conflicts(route_exports(spark, root))


def late_exports(spark: SparkSession, root: str) -> DataFrame:
    return ib.late_exports(read_table(spark, root, "export_files"))


def inbox_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return ib.inbox_day_summary(route_exports(spark, root))


def upsert_client_master(spark: SparkSession, root: str) -> DataFrame:
    """Merge every client load in day order into a master table in a new work folder."""
    return ms.upsert_client_master(spark, by_load_day(spark, _cl(spark, root), "clientes"),
                                   work_folder(spark, "client-master"))


def transaction_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load of movements in day order into a ledger in a new work folder."""
    return ld.transaction_ledger(spark, by_load_day(spark, read_table(spark, root, "movimientos"), "movimientos"),
                                 work_folder(spark, "ledger"))


def monthly_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice every month of movements in order, in a new work folder."""
    return ld.monthly_invoices(spark, by_load_day(spark, read_table(spark, root, "movimientos"), "movimientos"),
                               work_folder(spark, "invoices"))


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lake as a star schema in a new work folder, and read every transaction back through it."""
    folder = work_folder(spark, "star")
    sr.publish_star_schema(spark, _tx(spark, root), _cl(spark, root), _pv(spark, root), folder)
    return sr.star_rows(spark, folder)


def by_load_day(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` partitioned by load day and read them back, so that a job over one load reads that load only."""
    path = work_folder(spark, f"{name}-by-day")
    rows.write.partitionBy("load_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
