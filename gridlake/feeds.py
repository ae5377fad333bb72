"""The four grid feeds: declared columns, quality rules and silver projections.

One rule list per feed drives three outputs -- the validated (silver) table, the
quarantine table and the expectation metrics -- so they cannot drift apart.

Two views of the same rules exist because the two consumers need different grain:

* ``expectations``: named pass conditions, counted one by one in the metrics
  (a row may break several).
* ``reasons``: ordered violation tests; the first one a row breaks becomes its
  ``quarantine_reason``.

A row is valid exactly when it breaks no reason, which is exactly when it passes
every expectation. A null in a tested value is a violation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

LINEAGE_COLUMNS = [
    ("ingest_ts", "TIMESTAMP"),
    ("source_system", "STRING"),
    ("batch_id", "STRING"),
]
BRONZE_TAIL = [
    ("_rescued_data", "STRING"),
    ("_source_file", "STRING"),
    ("_source_modified_at", "TIMESTAMP"),
]


def _between(name: str, low: float, high: float) -> str:
    return f"{name} BETWEEN {low} AND {high}"


def _outside(name: str, low: float, high: float) -> str:
    return f"NOT ({name} BETWEEN {low} AND {high})"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    data_columns: list[tuple[str, str]]
    expectations: list[tuple[str, str]]
    reasons: list[tuple[str, str]]
    silver_columns: list[str]
    cluster_by: list[str] = field(default_factory=list)

    @property
    def declared_columns(self) -> list[tuple[str, str]]:
        """Typed columns of a landed line: the data columns plus batch metadata."""
        return self.data_columns + LINEAGE_COLUMNS

    @property
    def bronze_columns(self) -> list[tuple[str, str]]:
        return self.declared_columns + BRONZE_TAIL

    def bronze_ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.bronze_columns)

    def valid(self, ignoring: str | None = None) -> Column:
        """True when the row passes every expectation but ``ignoring`` (null counts as failing)."""
        cond = F.lit(True)
        for name, passes in self.expectations:
            if name != ignoring:
                cond = cond & F.coalesce(F.expr(passes), F.lit(False))
        return cond

    def first_reason(self) -> Column:
        """The first broken rule in rule order, or null for a valid row."""
        expr = None
        for reason, broken in self.reasons:
            test = F.coalesce(F.expr(broken), F.lit(False))
            expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
        return expr


PARSED = "_rescued_data IS NULL"
PARSE_ERROR = ("SCHEMA_OR_PARSE_ERROR", "_rescued_data IS NOT NULL")

GRID_ASSETS = FeedSpec(
    name="grid_assets",
    data_columns=[
        ("asset_id", "STRING"),
        ("asset_type", "STRING"),
        ("service_region", "STRING"),
        ("capacity_mw", "DECIMAL(10,2)"),
        ("criticality", "STRING"),
        ("commissioned_year", "INT"),
    ],
    expectations=[
        ("valid_asset_id", "asset_id IS NOT NULL"),
        ("valid_capacity", "capacity_mw > 0"),
        ("parsed_asset_record", PARSED),
    ],
    reasons=[
        PARSE_ERROR,
        ("MISSING_ASSET_ID", "asset_id IS NULL"),
        ("INVALID_CAPACITY", "capacity_mw IS NULL OR capacity_mw <= 0"),
    ],
    silver_columns=[
        "asset_id", "asset_type", "service_region", "capacity_mw", "criticality",
        "commissioned_year", "asset_age_years", "ingest_ts", "batch_id", "_source_file",
    ],
    cluster_by=["asset_id"],
)

METER_READINGS = FeedSpec(
    name="meter_readings",
    data_columns=[
        ("reading_id", "STRING"),
        ("asset_id", "STRING"),
        ("reading_ts", "TIMESTAMP"),
        ("service_region", "STRING"),
        ("asset_type", "STRING"),
        ("capacity_mw", "DECIMAL(10,2)"),
        ("demand_mw", "DECIMAL(12,3)"),
        ("voltage_kv", "DECIMAL(6,3)"),
        ("frequency_hz", "DECIMAL(6,3)"),
        ("outage_flag", "BOOLEAN"),
    ],
    expectations=[
        ("valid_reading_id", "reading_id IS NOT NULL"),
        ("valid_asset_reference", "asset_id IS NOT NULL"),
        ("valid_demand", "demand_mw >= 0"),
        ("valid_voltage", _between("voltage_kv", 10, 16)),
        ("valid_frequency", _between("frequency_hz", 58, 61)),
        ("valid_reading_capacity", "capacity_mw > 0"),
        ("parsed_meter_record", PARSED),
    ],
    reasons=[
        PARSE_ERROR,
        ("MISSING_READING_ID", "reading_id IS NULL"),
        ("MISSING_ASSET_ID", "asset_id IS NULL"),
        ("MISSING_DEMAND", "demand_mw IS NULL"),
        ("NEGATIVE_DEMAND", "demand_mw < 0"),
        ("MISSING_VOLTAGE", "voltage_kv IS NULL"),
        ("INVALID_VOLTAGE", _outside("voltage_kv", 10, 16)),
        ("MISSING_FREQUENCY", "frequency_hz IS NULL"),
        ("INVALID_FREQUENCY", _outside("frequency_hz", 58, 61)),
        ("INVALID_CAPACITY", "capacity_mw IS NULL OR capacity_mw <= 0"),
    ],
    silver_columns=[
        "reading_id", "asset_id", "reading_ts", "reading_date", "service_region", "asset_type",
        "capacity_mw", "demand_mw", "capacity_utilization_pct", "voltage_kv", "frequency_hz",
        "outage_flag", "batch_id", "_source_file",
    ],
    cluster_by=["reading_date", "service_region", "asset_id"],
)

OUTAGE_EVENTS = FeedSpec(
    name="outage_events",
    data_columns=[
        ("outage_id", "STRING"),
        ("asset_id", "STRING"),
        ("outage_start", "TIMESTAMP"),
        ("service_region", "STRING"),
        ("asset_type", "STRING"),
        ("criticality", "STRING"),
        ("duration_minutes", "INT"),
        ("customers_affected", "INT"),
        ("cause", "STRING"),
        ("restoration_cost_usd", "DECIMAL(14,2)"),
        ("lost_revenue_usd", "DECIMAL(14,2)"),
        ("severity", "STRING"),
    ],
    expectations=[
        ("valid_outage_id", "outage_id IS NOT NULL"),
        ("valid_outage_asset", "asset_id IS NOT NULL"),
        ("positive_duration", "duration_minutes > 0"),
        ("positive_customer_impact", "customers_affected > 0"),
        ("parsed_outage_record", PARSED),
    ],
    reasons=[
        PARSE_ERROR,
        ("MISSING_OUTAGE_ID", "outage_id IS NULL"),
        ("MISSING_ASSET_ID", "asset_id IS NULL"),
        ("MISSING_DURATION", "duration_minutes IS NULL"),
        ("INVALID_DURATION", "duration_minutes <= 0"),
        ("MISSING_CUSTOMER_IMPACT", "customers_affected IS NULL"),
        ("INVALID_CUSTOMER_IMPACT", "customers_affected <= 0"),
    ],
    silver_columns=[
        "outage_id", "asset_id", "outage_start", "outage_date", "service_region", "asset_type",
        "criticality", "duration_minutes", "customers_affected", "cause", "restoration_cost_usd",
        "lost_revenue_usd", "severity", "batch_id", "_source_file",
    ],
    cluster_by=["outage_date", "service_region", "asset_id"],
)

WEATHER_HOURLY = FeedSpec(
    name="weather_hourly",
    data_columns=[
        ("weather_ts", "TIMESTAMP"),
        ("service_region", "STRING"),
        ("temperature_f", "DECIMAL(5,1)"),
        ("wind_mph", "DECIMAL(5,1)"),
        ("condition", "STRING"),
        ("alert_level", "STRING"),
    ],
    expectations=[
        ("valid_weather_timestamp", "weather_ts IS NOT NULL"),
        ("plausible_temperature", _between("temperature_f", -40, 130)),
        ("parsed_weather_record", PARSED),
    ],
    reasons=[
        PARSE_ERROR,
        ("MISSING_WEATHER_TS", "weather_ts IS NULL"),
        ("MISSING_TEMPERATURE", "temperature_f IS NULL"),
        ("INVALID_TEMPERATURE", _outside("temperature_f", -40, 130)),
    ],
    silver_columns=[
        "weather_ts", "weather_date", "service_region", "temperature_f", "wind_mph",
        "condition", "alert_level", "batch_id", "_source_file",
    ],
    cluster_by=["weather_date", "service_region", "weather_ts"],
)

FEEDS: dict[str, FeedSpec] = {
    f.name: f for f in (GRID_ASSETS, METER_READINGS, OUTAGE_EVENTS, WEATHER_HOURLY)
}
