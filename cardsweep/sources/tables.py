"""Declared schemas of the source tables and their readers.

Schemas are declared rather than inferred: at scale, inference reads every
file footer, and a declared type catches a drifting upstream early.
Timestamps carry no zone (``timestamp_ntz``) and money is ``decimal(19,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROFILE_FIELDS = ("first_name", "last_name", "address_line1", "address_line2", "city", "state", "zip", "country_code")

SCHEMAS: dict[str, T.StructType] = {
    # One row per daily import file of cardholder records.
    "import_headers": _schema(("header_id", L), ("work_of_date", TS), ("file_name", S),
                              ("record_count", L), ("loaded_at", TS)),
    # Cardholder profile changes from the imports; many per card.
    "profile_records": _schema(("record_id", L), ("header_id", L), ("issuer_client_id", L), ("client_name", S),
                               ("subprogram_id", L), ("bin_currency", S), ("proxy_number", S),
                               *[(c, S) for c in PROFILE_FIELDS], ("changed_at", TS)),
    # The client-program dimension; ids are numeric text.
    "program_clients": _schema(("client_id", S), ("subprogram_id", S), ("currency", S), ("client_name", S)),
    # Display names per (client, subprogram) from a second system.
    "program_directory": _schema(("client_id", L), ("subprogram_id", L), ("client_name", S), ("subprogram_name", S)),
    # Cards, load and breakage per (client, subprogram, month key).
    "monthly_totals": _schema(("client_id", L), ("subprogram_id", L), ("month_year", I), ("client_name", S),
                              ("subprogram_name", S), ("total_cards", L), ("total_load", MONEY),
                              ("breakage", MONEY), ("inserted_at", TS)),
    # One row per expired card and expiry month.
    "card_expirations": _schema(("row_id", L), ("client_id", L), ("client_name", S), ("month_year", I),
                                ("account_ending", S), ("card_proxy", S), ("created_at", TS), ("expires_at", TS),
                                ("value_load", MONEY), ("breakage", MONEY), ("address3", S), ("client_ref", S),
                                *[(c, S) for c in PROFILE_FIELDS], ("client_key", S), ("client_unique_id", S),
                                ("comment", S), ("payment_ref", S)),
    # One row per revenue-share report.
    "report_configs": _schema(("report_id", S), ("account_id", S), ("report_name", S), ("vendor_code", S),
                              ("remittance", S), ("client_share", T.DecimalType(5, 2)), ("active", T.BooleanType()),
                              ("deleted", T.BooleanType())),
    # One row per billed company.
    "billing_accounts": _schema(("account_id", S), ("company_name", S)),
    # Settlement figures per (report, month key).
    "report_summaries": _schema(("report_id", S), ("month_year", I), ("client_ids", S), ("client_names", S),
                                ("currency", S), ("total_cards", L), ("total_load", MONEY),
                                ("total_breakage", MONEY), ("shared_reissue_count", L),
                                ("shared_reissue_total", MONEY), ("card_fee", MONEY), ("unfunded_card_fee", MONEY),
                                ("client_reissue_count", L), ("client_reissue_total", MONEY), ("adjustments", MONEY),
                                ("current_month_breakage", MONEY), ("breakage_owed", MONEY)),
    # Totals fetched from upstream; the newest answer of a key has the greatest fetch_row_id.
    "fetched_totals": _schema(("fetch_row_id", L), ("fetched_at", TS), ("client_id", L), ("subprogram_id", L),
                              ("month_year", I), ("client_name", S), ("subprogram_name", S), ("total_cards", L),
                              ("total_load", MONEY), ("breakage", MONEY)),
    # Balance postings per report.
    "ledger_entries": _schema(("transaction_id", L), ("report_id", S), ("transaction_date", TS), ("trans_by", S),
                              ("outstanding_balance", MONEY)),
    # Orders migrated from another database, every value still text.
    "legacy_orders": _schema(("order_id", S), ("order_kind", S), ("program_id", S), ("row_loc_id", S),
                             ("funding_id", S), ("created_on", S), ("shipped_on", S), ("is_active", S),
                             ("amount", S), ("unsigned_ref", S), ("attributes", S), ("payload", T.BinaryType())),
    # Program and location names.
    "program_locations": _schema(("row_loc_id", L), ("location_id", S), ("location_name", S), ("program_id", L),
                                 ("program_name", S)),
}
# Settlement summaries computed for reports that may lack one.
SCHEMAS["computed_summaries"] = T.StructType(
    [*_schema(("summary_id", L), ("computed_at", TS)).fields, *SCHEMAS["report_summaries"].fields])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str, where: Column | str | None = None) -> DataFrame:
    """Read one table with its declared schema; ``where`` reaches the Parquet scan as a pushed filter."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
    return df.where(where) if where is not None else df


class Tables:
    """Lazy mapping from table name to DataFrame over one source folder.

    ``overrides`` replaces a table by another DataFrame, e.g. the monthly
    totals with rows a backfill appended.
    """

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return scan_table(self.spark, self.source_dir, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return Tables(self.spark, self.source_dir, {**self._overrides, name: df})
