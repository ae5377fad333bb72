"""The query catalogue: one function per report, each taking ``(spark, root)``.

``root`` is the folder holding the stored tables (``<root>/<name>.parquet``). Every
function returns a lazy DataFrame built from those tables; parameters have
defaults taken from the data itself (for example the newest landing time as the
refresh time), so a rerun over the same tables returns the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS
from gridlake.functions.filters import Filters
from gridlake.operators import concurrency, dashboard, gold, latest, operations, quality, repeats, shaping
from gridlake.plans.layers import GridLayers
from gridlake.session import configure
from gridlake.sources.tables import read_table as _read_stored


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table, read with the package's session settings (UTC dates) in force."""
    return _read_stored(configure(spark), root, name)


# Version of the layout of stored refreshes and model runs; a new layout starts new folders.
STORE_LAYOUT = "4"


def _layers(spark: SparkSession, root: str, as_of=None) -> GridLayers:
    return GridLayers(spark, root, as_of=as_of)


def _once(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A gold table that one report reads several times, cut from its lineage.

    The table is small (days x regions, or one row per asset) but derived from all
    readings; a reliable checkpoint in the shared folder makes the report aggregate
    the readings once instead of once per use.
    """
    from gridlake.session import shared_root

    shared_root(spark)
    return df.checkpoint(eager=True)


# -- validation layer ---------------------------------------------------------------

def silver_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Validated meter readings with reading date and capacity utilisation."""
    return _layers(spark, root).silver("meter_readings")


def silver_outage_events(spark: SparkSession, root: str) -> DataFrame:
    """Validated outage events with outage date."""
    return _layers(spark, root).silver("outage_events")


def silver_grid_assets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Validated asset master rows with their age at ``as_of``."""
    return _layers(spark, root, as_of).silver("grid_assets")


def silver_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Validated hourly weather with weather date."""
    return _layers(spark, root).silver("weather_hourly")


def dq_expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each named rule of each feed (each rule counted on its own)."""
    layers = _layers(spark, root)
    frames = [layers.metrics(f) for f in ("grid_assets", "meter_readings", "outage_events", "weather_hourly")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _quarantine(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return _layers(spark, root).quarantine(feed)


def quarantine_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rejected meter readings with the first broken rule (batch form of the quarantine stream)."""
    return _quarantine(spark, root, "meter_readings")


def quarantine_outage_events(spark: SparkSession, root: str) -> DataFrame:
    """Rejected outage events with the first broken rule."""
    return _quarantine(spark, root, "outage_events")


def quarantine_grid_assets(spark: SparkSession, root: str) -> DataFrame:
    """Rejected asset master rows with the first broken rule."""
    return _quarantine(spark, root, "grid_assets")


def quarantine_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rejected hourly weather rows with the first broken rule."""
    return _quarantine(spark, root, "weather_hourly")


def conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: landed rows against validated plus quarantined rows; fails when a feed doesn't balance."""
    layers = _layers(spark, root)
    frames = [quality.conservation_counts(layers.bronze(f), f) for f in FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    report = _once(spark, out)
    quality.assert_balanced(report)
    return report


def asset_master_current(spark: SparkSession, root: str) -> DataFrame:
    """Current asset master: newest landed version of every asset."""
    return latest.asset_master_current(read_table(spark, root, "grid_assets"))


def merge_readings_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Readings keyed by reading id, one newest copy each (re-landed files count once).

    The keyed table lies in the shared folder, one for each set of input files; merging the
    same rows again leaves it as it is.
    """
    from gridlake.plans import keyed
    from gridlake.session import shared_root

    readings = read_table(spark, root, "meter_readings")
    return keyed.merge_readings(spark, f"{shared_root(spark)}/gridlake/keyed/{_input_tag(spark, root, ['meter_readings'])}", readings)


# -- gold tables --------------------------------------------------------------------

def gold_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily scorecard per region: demand, utilisation, overloads, outages, impact, cost, reliability."""
    return _layers(spark, root).executive_kpis


def gold_feeder_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every asset with telemetry ranked by the explainable risk score, with band and action."""
    return _layers(spark, root, as_of).feeder_risk


def gold_outage_root_cause(spark: SparkSession, root: str) -> DataFrame:
    """Validated outages by day, region, cause and severity: counts, duration, customers, cost."""
    return _layers(spark, root).outage_root_cause


def gold_load_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily regional load beside daily weather, for days present on both sides."""
    return _layers(spark, root).load_weather


def gold_kpi_span(spark: SparkSession, root: str) -> DataFrame:
    """Release check: scorecard rows and the dates they span."""
    return dashboard.gold_kpi_span(_layers(spark, root).executive_kpis)


def risk_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Release check: assets per risk band with the lowest and highest peak utilisation."""
    return dashboard.risk_band_summary(_layers(spark, root).feeder_risk)


# -- dashboard ----------------------------------------------------------------------

def executive_summary(spark: SparkSession, root: str, filters: Filters | None = None, as_of=None) -> DataFrame:
    """Headline figures; ``as_of`` (the refresh time shown) defaults to the newest landing."""
    layers = _layers(spark, root)
    stamp = as_of if as_of is not None else layers.last_landed_at("meter_readings", "outage_events")
    return dashboard.executive_summary(layers.executive_kpis, stamp, filters)


def feeder_risk_top(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """The six riskiest assets after region and risk-band filters."""
    return dashboard.feeder_risk_top(_layers(spark, root).feeder_risk, filters)


def outage_causes(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Pareto of outage causes after region and period filters."""
    return dashboard.outage_causes(_layers(spark, root).outage_root_cause, filters)


def regional_impact(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Customers, exposure and mean reliability per region after filters."""
    return dashboard.regional_impact(_layers(spark, root).executive_kpis, filters)


def kpi_trend(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """The twelve latest scorecard days after filters, newest first."""
    return dashboard.kpi_trend(_layers(spark, root).executive_kpis, filters)


def kpi_trend_chronological(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """The same twelve days as the KPI trend, oldest first."""
    return dashboard.kpi_trend_chronological(_layers(spark, root).executive_kpis, filters)


def reliability_trend(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Daily reliability averaged over regions after filters, by date."""
    return dashboard.reliability_trend(_layers(spark, root).executive_kpis, filters)


def exposure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily financial exposure per region, by date."""
    return dashboard.exposure_trend(_layers(spark, root).executive_kpis)


def anomaly_trend(spark: SparkSession, root: str) -> DataFrame:
    """The ten region-days whose exposure is furthest from the region's history (z-score)."""
    return dashboard.anomaly_trend(_layers(spark, root).executive_kpis)


def heatwave_load_weather(spark: SparkSession, root: str) -> DataFrame:
    """July peak demand beside average temperature per region, for the heat-wave chart."""
    return dashboard.heatwave_load_weather(_layers(spark, root).load_weather)


def top_lost_revenue_days(spark: SparkSession, root: str) -> DataFrame:
    """Release check: the twenty region-days with the largest lost revenue."""
    return dashboard.top_lost_revenue_days(_layers(spark, root).executive_kpis)


def top_risk_assets(spark: SparkSession, root: str) -> DataFrame:
    """Release check: the twenty assets with the highest risk score."""
    return dashboard.top_risk_assets(_layers(spark, root).feeder_risk)


def distinct_regions(spark: SparkSession, root: str) -> DataFrame:
    """Region texts present in the scorecard, for slicers and chart series."""
    return dashboard.distinct_regions(_layers(spark, root).executive_kpis)


def exposure_pivot_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily exposure with one column per service region."""
    return shaping.exposure_pivot_by_region(dashboard.exposure_trend(_layers(spark, root).executive_kpis))


def cause_share(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Each cause's share of total exposure and its rank, after filters."""
    return shaping.cause_share(dashboard.outage_causes(_layers(spark, root).outage_root_cause, filters))


def region_bar_scale(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Each region's exposure scaled to the largest, with a floor, for bar widths."""
    return shaping.region_bar_scale(dashboard.regional_impact(_layers(spark, root).executive_kpis, filters))


def regional_impact_by_measure(
    spark: SparkSession, root: str, filters: Filters | None = None,
    measure: str = "financial_impact_usd", direction: str = "desc",
) -> DataFrame:
    """Regional impact ranked by a chosen measure and direction."""
    regional = dashboard.regional_impact(_layers(spark, root).executive_kpis, filters)
    return shaping.regional_impact_by_measure(regional, measure, direction)


def headline_insight(spark: SparkSession, root: str, filters: Filters | None = None, as_of=None) -> DataFrame:
    """Top cause and region with their shares, and reliability against the target."""
    layers = _layers(spark, root)
    kpis = _once(spark, layers.executive_kpis)
    stamp = as_of if as_of is not None else layers.last_landed_at("meter_readings", "outage_events")
    causes = dashboard.outage_causes(layers.outage_root_cause, filters)
    regional = dashboard.regional_impact(kpis, filters)
    summary = dashboard.executive_summary(kpis, stamp, filters)
    return shaping.headline_insight(causes, regional, summary)


def scorecard_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far rows that landed twice inflate the scorecard; the corrected scorecard is written too."""
    from gridlake.session import new_run_folder

    layers = _layers(spark, root)
    readings, outages = (repeats.counted_once(layers.bronze(feed), feed) for feed in ("meter_readings", "outage_events"))
    path = f"{new_run_folder(spark, 'scorecard_audit')}/gold_executive_kpis_corrected"
    gold.executive_kpis(readings, outages).write.parquet(path)
    return repeats.repeat_audit(layers.executive_kpis, spark.read.parquet(path), readings)


# -- operations ---------------------------------------------------------------------

def _newest(df: DataFrame, col: str):
    """The greatest value of ``col`` as a scalar subquery (the default report time)."""
    return df.select(F.max(col)).scalar()


def _most_frequent(df: DataFrame, col, tie_desc: bool = False):
    """The non-null value of ``col`` with the most rows, as a scalar subquery.

    Ties go to the smallest value (the greatest with ``tie_desc``). The count is a
    partial-then-final aggregate and the pick a top-1, so only one row per value
    crosses the shuffle.
    """
    c = F.col(col) if isinstance(col, str) else col
    counts = df.where(c.isNotNull()).groupBy(c.alias("v")).count()
    tie = F.col("v").desc() if tie_desc else F.col("v").asc()
    return counts.orderBy(F.col("count").desc(), tie).limit(1).select("v").scalar()


def ai_usage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seven days of assistant questions up to ``as_of`` (default: the newest question)."""
    questions = read_table(spark, root, "ai_questions")
    return operations.ai_usage(questions, as_of if as_of is not None else _newest(questions, "created_at"))


def ai_gateway_usage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seven days of gateway traffic up to ``as_of`` (default: the newest request)."""
    usage = read_table(spark, root, "model_usage")
    return operations.ai_gateway_usage(usage, as_of if as_of is not None else _newest(usage, "event_time"))


def query_latency(spark: SparkSession, root: str, warehouse_id=None, as_of=None) -> DataFrame:
    """95th-percentile statement duration of a warehouse (default: the busiest) over seven days.

    Statements that the log repeats count once.
    """
    history = read_table(spark, root, "query_history")
    wh = warehouse_id if warehouse_id is not None else _most_frequent(history, "compute.warehouse_id")
    stamp = as_of if as_of is not None else _newest(history, "start_time")
    return operations.query_latency(history.dropDuplicates(["statement_id"]), wh, stamp)


def latest_user_settings(spark: SparkSession, root: str, owner_email: str | None = None) -> DataFrame:
    """Newest saved dashboard settings of every owner (or of one); addresses match in any case."""
    log = read_table(spark, root, "user_settings_log").withColumn("owner_email", F.lower(F.trim("owner_email")))
    return operations.latest_user_settings(log, owner_email.strip().lower() if owner_email else None)


def warehouse_spend(spark: SparkSession, root: str, warehouse_id=None, as_of=None) -> DataFrame:
    """Month-to-date spend of a warehouse (default: the one with the most usage records)."""
    usage = read_table(spark, root, "billing_usage")
    prices = read_table(spark, root, "list_prices")
    wh = warehouse_id if warehouse_id is not None else _most_frequent(usage, "usage_metadata.warehouse_id")
    stamp = as_of if as_of is not None else _newest(usage, "usage_start_time")
    return operations.warehouse_spend(usage, prices, wh, stamp)


def priced_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every usage record with the list price valid at its start and its cost."""
    return operations.priced_usage(read_table(spark, root, "billing_usage"), read_table(spark, root, "list_prices"))


def refresh_run_timeline(spark: SparkSession, root: str, pipeline_id=None) -> DataFrame:
    """Latest project job runs and refresh updates (default pipeline: the one with most updates)."""
    runs = read_table(spark, root, "job_runs")
    updates = read_table(spark, root, "pipeline_updates")
    pid = pipeline_id if pipeline_id is not None else _most_frequent(updates, "pipeline_id", tie_desc=True)
    return operations.refresh_run_timeline(runs, updates, pid)


def report_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tiles per saved report and owner."""
    return operations.report_item_counts(read_table(spark, root, "report_items"))


def next_item_position(spark: SparkSession, root: str) -> DataFrame:
    """The position a new tile takes in each report."""
    return operations.next_item_position(read_table(spark, root, "report_items"))


def owner_report_items(spark: SparkSession, root: str, owner_email=None, report_id=None) -> DataFrame:
    """One owner's report in display order (default: the owner and report with most tiles)."""
    items = read_table(spark, root, "report_items")
    if owner_email is None or report_id is None:
        pair = _most_frequent(items, F.struct("owner_email", "report_id"))
        owner_email, report_id = pair["owner_email"], pair["report_id"]
    return operations.owner_report_items(items, owner_email, report_id)


def saved_filter_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each saved tile's filter text read into region, period and risk, with validity."""
    return operations.saved_filter_parse(read_table(spark, root, "report_items"))


# -- ingestion ----------------------------------------------------------------------

def _ingest_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    from gridlake.sources import landing

    lines = landing.feed_lines(read_table(spark, root, "landing_lines"), feed)
    return landing.parse_lines(lines, feed)


def ingest_meter_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bronze meter readings parsed from the landed JSON lines, with rescued data and lineage."""
    return _ingest_lines(spark, root, "meter_readings")


def ingest_outage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bronze outage events parsed from the landed JSON lines."""
    return _ingest_lines(spark, root, "outage_events")


def ingest_asset_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bronze asset master rows parsed from the landed JSON lines."""
    return _ingest_lines(spark, root, "grid_assets")


def ingest_weather_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bronze hourly weather parsed from the landed JSON lines."""
    return _ingest_lines(spark, root, "weather_hourly")


# -- heat-wave statistics and the risk model ------------------------------------------

def welch_ttest_heatwave(spark: SparkSession, root: str) -> DataFrame:
    """Welch's t-test of heat-wave regions against the rest during the heat-wave week."""
    from gridlake.operators import causal

    return causal.welch_ttest(_layers(spark, root).executive_kpis)


def diff_in_diff_heatwave(spark: SparkSession, root: str) -> DataFrame:
    """Difference-in-differences estimate of the heat wave's extra daily exposure."""
    from gridlake.operators import causal

    return causal.diff_in_diff(_layers(spark, root).executive_kpis)


def heatwave_pretrend_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether heat-wave and other regions moved in parallel before the heat wave."""
    from gridlake.operators import causal

    return causal.pretrend(_layers(spark, root).executive_kpis)


def high_outage_label(spark: SparkSession, root: str) -> DataFrame:
    """Each ranked asset labelled by outage count against the fleet median."""
    from gridlake.operators import risk_model

    return risk_model.high_outage_label(_once(spark, _layers(spark, root).feeder_risk))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Label mix of the reproducible 70/30 split of the labelled assets."""
    from gridlake.operators import risk_model
    from gridlake.session import shared_root

    shared_root(spark)
    # One row per asset, read by several branches of the split: a reliable checkpoint
    # in the shared folder keeps the readings from being aggregated once per branch.
    labelled = risk_model.high_outage_label(_layers(spark, root).feeder_risk).checkpoint(eager=True)
    return risk_model.stratified_split(labelled)


def _input_tag(spark: SparkSession, root: str, feeds: list[str]) -> str:
    """A short text that changes when the files of the feeds under ``root`` do."""
    import hashlib

    parts = [root.rstrip("/"), STORE_LAYOUT]
    for feed in feeds:
        rows = read_table(spark, root, feed)
        newest, n = rows.agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
        parts.append(f"{len(rows.inputFiles())} files, {n} rows, {newest}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def _insights_folder(spark: SparkSession, root: str) -> str:
    """Folder of the recorded model runs over the present content of the tables under ``root``."""
    from gridlake.session import shared_root

    tag = _input_tag(spark, root, ["grid_assets", "meter_readings", "outage_events"])
    return f"{shared_root(spark)}/gridlake/insights/{tag}"


def ml_insights_run(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Run the heat-wave statistics and the risk model, record them, return the run's row.

    With ``gold_root``, a refresh of the tables under ``root``, its gold tables are read
    instead of being derived from the readings again.
    """
    from gridlake.plans import insights

    layers = GridLayers(spark, root, gold_root=gold_root)
    return insights.run_insights(
        spark, _once(spark, layers.executive_kpis), _once(spark, layers.feeder_risk), _insights_folder(spark, root)
    )


def _ensure_run(spark: SparkSession, root: str, gold_root: str | None = None) -> str:
    from gridlake.plans import insights

    folder = _insights_folder(spark, root)
    try:
        spark.read.parquet(f"{folder}/{insights.INSIGHTS_TABLE}").limit(1).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ml_insights_run(spark, root, gold_root)
    return folder


def ml_insights_latest(spark: SparkSession, root: str) -> DataFrame:
    """The most recent recorded run (running one first when none is recorded)."""
    from gridlake.plans import insights

    return insights.latest_insights(spark, _ensure_run(spark, root))


def asset_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the latest recorded model run for every ranked asset."""
    from gridlake.plans import insights

    return insights.load_predictions(spark, _ensure_run(spark, root))


def asset_risk_predictions_top(spark: SparkSession, root: str) -> DataFrame:
    """The eight assets of the latest run most likely to run high outage frequency."""
    from gridlake.operators import risk_model
    from gridlake.plans import insights

    return risk_model.top_predictions(insights.load_predictions(spark, _ensure_run(spark, root)))


# -- layered refresh jobs -------------------------------------------------------------

def medallion_full_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Run the whole layered refresh from the landed grid tables; rows per written table."""
    from gridlake.plans import medallion

    paths = medallion.full_refresh(spark, root, as_of=as_of)
    return medallion.table_counts(spark, paths)


def new_batch_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the grid tables, then the landed lines as the next batch; business checks."""
    from gridlake.plans import medallion

    paths = medallion.full_refresh(spark, root)
    medallion.ingest_landing_batch(spark, paths, medallion.stream_lines_table(spark, root))
    medallion.refresh_silver_gold(spark, paths)
    return medallion.new_batch_checks(spark, paths)


def bronze_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Append the meter reading files to their bronze table with a checkpoint; the table's rows.

    Table and checkpoint lie in the shared folder, in one place for each set of input files,
    so a run after a stop goes on with the files that weren't committed.
    """
    from gridlake.session import shared_root
    from gridlake.streaming import streams

    folder = f"{shared_root(spark)}/gridlake/bronze_readings/{_input_tag(spark, root, ['meter_readings'])}"
    streams.run(streams.bronze_from_table(
        spark, root, "meter_readings", f"{folder}/bronze_meter_readings", f"{folder}/_checkpoints/bronze",
    ))
    return spark.read.parquet(f"{folder}/bronze_meter_readings")


def landing_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the four grid tables as JSON-lines landing files; lines landed per feed and batch.

    The files lie in the shared folder, in one place for each set of input files, so a rerun
    replaces the batches that an earlier run wrote.
    """
    from gridlake.session import shared_root
    from gridlake.sources import landing

    folder = f"{shared_root(spark)}/gridlake/landing/{_input_tag(spark, root, list(FEEDS))}"
    return landing.export_landing({feed: read_table(spark, root, feed) for feed in FEEDS}, folder)


def late_batch_kpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard over the stored rows, then updated for the days that the landed batch touches."""
    from gridlake.plans import batches

    journal = _new_layers(spark, root, list(batches.SCORED), F.lit(batches.STORED))
    batches.write_scorecard(journal)
    batches.apply_landed_batches(journal, read_table(spark, root, "landing_lines"), batches.SCORED)
    return batches.read_scorecard(journal)


def saved_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Saved reports after a change log took all tiles and dropped those without a title of their own.

    The log lies in the shared folder, one for each set of input files, so that requests which
    an earlier run applied are recognised.
    """
    from gridlake.plans.report_log import ReportLog
    from gridlake.session import shared_root

    items = read_table(spark, root, "report_items")
    log = ReportLog(spark, f"{shared_root(spark)}/gridlake/reports/{_input_tag(spark, root, ['report_items'])}")
    log.add_tiles(items)
    log.remove_tiles(items.where("title = visual_id"))
    return log.summary()


def _new_layers(spark: SparkSession, root: str, feeds: list[str], part):
    """Layers kept by batch in a new folder, started from the stored tables of ``feeds``."""
    from gridlake.plans import batches
    from gridlake.plans.journal import Journal
    from gridlake.session import new_run_folder

    journal = Journal(spark, new_run_folder(spark, "batches"))
    batches.load_tables(journal, {feed: read_table(spark, root, feed) for feed in feeds}, part)
    return journal


def silver_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Add the landed batches to layers that hold the stored rows; what each batch added."""
    from gridlake.plans import batches

    journal = _new_layers(spark, root, list(FEEDS), F.lit(batches.STORED))
    return batches.apply_landed_batches(journal, read_table(spark, root, "landing_lines"))


def withdraw_batch(spark: SparkSession, root: str, batch_id: str = "20260720-01") -> DataFrame:
    """The daily scorecard after the readings and outages of one batch were withdrawn from all layers."""
    from gridlake.plans import batches

    journal = _new_layers(spark, root, list(batches.SCORED), F.col("batch_id"))
    batches.write_scorecard(journal)
    batches.withdraw_batch(journal, batch_id)
    return batches.read_scorecard(journal)


def _refresh_folder(spark: SparkSession, root: str):
    """The refresh of the tables under ``root`` kept in the shared folder, run when missing.

    A refresh that stopped half way is simply run again into the same folder: its
    streams resume from their checkpoints and silver and gold are replaced.
    """
    from gridlake.plans import medallion
    from gridlake.session import shared_root

    tag = _input_tag(spark, root, list(FEEDS))
    paths = medallion.RefreshRoot(f"{shared_root(spark)}/gridlake/current/{tag}")
    if not medallion.is_complete(spark, paths):
        medallion.full_refresh(spark, root, out_root=paths.root)
    return paths


def data_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Gold tables of the current refresh with their last change and Fresh/Stale status."""
    from gridlake.plans import insights, medallion

    paths = _refresh_folder(spark, root)
    folder = _ensure_run(spark, root, paths.root)
    model_tables = {name: f"{folder}/{name}" for name in (insights.INSIGHTS_TABLE, insights.PREDICTIONS_TABLE)}
    return medallion.data_freshness(spark, paths, as_of, more=model_tables)


def gold_metadata_check(spark: SparkSession, root: str) -> DataFrame:
    """Column descriptions of the refreshed gold tables; fails when any of the 46 is blank."""
    from gridlake.plans import medallion

    return medallion.check_gold_metadata(spark, _refresh_folder(spark, root))


def layer_table_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Every table of the current refresh with what it holds; fails when a description is missing."""
    from gridlake.plans import medallion

    return medallion.table_descriptions(spark, _refresh_folder(spark, root))


def quarantine_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per feed and first broken rule, largest first."""
    layers = _layers(spark, root)
    frames = [quality.reason_summary(layers.bronze(f), f) for f in FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy(F.col("rows").desc(), "feed", "quarantine_reason")


def saved_tile_rerun(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every saved tile's query re-run with its saved filters; one row per tile result row."""
    from gridlake.operators import tile_rerun

    layers = _layers(spark, root)
    stamp = as_of if as_of is not None else layers.last_landed_at("meter_readings", "outage_events")
    return tile_rerun.rerun_tiles(
        read_table(spark, root, "report_items"),
        _once(spark, layers.executive_kpis), _once(spark, layers.feeder_risk),
        _once(spark, layers.outage_root_cause), _once(spark, layers.load_weather), stamp,
    )


def late_reading_summary(spark: SparkSession, root: str) -> DataFrame:
    """Validated readings per landing batch, how many landed late and how many days they reopen."""
    return quality.late_reading_summary(_layers(spark, root).bronze("meter_readings"))


def dq_metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """Rule failure counts recorded by the current refresh: each silver refresh and quarantine micro-batch."""
    from gridlake.plans import medallion

    paths = _refresh_folder(spark, root)
    return medallion.read_rule_counts(spark, paths).select(
        "stage", "micro_batch", "feed", "rule", "failed_rows", "total_rows", "recorded_at"
    ).orderBy("feed", "rule", "recorded_at", "stage")


# -- what runs at the same time --------------------------------------------------------

def customers_out_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per day and region the most customers without power at one moment, and when."""
    return concurrency.customers_out_peak(silver_outage_events(spark, root))


def overload_before_outage(spark: SparkSession, root: str) -> DataFrame:
    """Per outage cause, overloads of the asset in the day before against the same day a week earlier."""
    return concurrency.overload_before_outage(silver_meter_readings(spark, root), silver_outage_events(spark, root))


def capacity_history_overloads(spark: SparkSession, root: str) -> DataFrame:
    """Overloads of each asset by the capacity in force at each reading; stores the asset history."""
    from gridlake.session import new_run_folder

    layers = _layers(spark, root)
    folder = new_run_folder(spark, "asset-history")
    concurrency.asset_history(layers.valid_assets).write.parquet(folder)
    return concurrency.capacity_history_overloads(layers.bronze("meter_readings"), spark.read.parquet(folder))


def statement_cost(spark: SparkSession, root: str) -> DataFrame:
    """The cost of each SQL warehouse charged to the statements that ran on it."""
    return concurrency.statement_cost(*(read_table(spark, root, t) for t in ("query_history", "billing_usage", "list_prices")))


def query_latency_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse's trailing 7-day p95 statement duration, from stored daily summaries."""
    from gridlake.operators import latency_summaries
    from gridlake.session import new_run_folder

    folder = new_run_folder(spark, "statement-durations")
    latency_summaries.store_days(read_table(spark, root, "query_history"), folder)
    return latency_summaries.latency_trend(latency_summaries.stored_days(spark, folder))


def cluster_silver_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the validated readings clustered by asset and date; what each block holds."""
    from gridlake.plans import clustering
    from gridlake.session import new_run_folder

    folder = new_run_folder(spark, "clustered-readings")
    clustering.write_clustered(silver_meter_readings(spark, root), folder, "asset_id", "reading_date")
    return clustering.block_list(spark, folder, "asset_id", "reading_date")
