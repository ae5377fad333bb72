"""Validated layers kept by batch: add, replace or withdraw a batch without touching the others.

The bronze, silver and quarantine tables of the feeds have one part for each batch, the daily
scorecard one for each day. A batch that arrives again replaces its own rows; one that is
withdrawn takes its rows out of every layer. Each change is one version of the journal, so
the layers always agree with each other, also after a stop at any point.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS
from gridlake.operators import gold, quality
from gridlake.plans.journal import PART, Journal, Staged
from gridlake.sources import landing

#: The part that holds the rows of stored tables, which come without a landed batch.
STORED = "stored tables"
DATES = {"meter_readings": "reading_date", "outage_events": "outage_date", "weather_hourly": "weather_date"}
SCORECARD = "gold_executive_kpis"
#: The feeds that the scorecard is made of.
SCORED = ("meter_readings", "outage_events")


def _validated_parts(journal: Journal, feed: str, bronze: DataFrame) -> dict[str, Staged]:
    """Silver and quarantine parts of the written rows ``bronze``, by the batch that each row is in."""
    # Assets age from the date of the newest asset file, whichever batch brought it.
    spec = FEEDS[feed]
    silver = quality.validated(bronze, spec).select(*spec.silver_columns, PART)
    rejected = quality.quarantine(bronze, spec, keep=(PART,))
    return {
        f"silver_{feed}": journal.stage(silver, F.col(PART), spec.cluster_by),
        f"quarantine_{feed}": journal.stage(rejected, F.col(PART)),
    }


def _bronze_columns(feed: str) -> list[str]:
    return [name for name, _ in FEEDS[feed].bronze_columns]


def load_tables(journal: Journal, tables: dict[str, DataFrame], part: Column) -> None:
    """Start the layers of the feeds in ``tables`` from stored bronze rows; ``part`` names the batch of a row."""
    changes = {}
    for feed, rows in tables.items():
        bronze = journal.stage(rows.select(*_bronze_columns(feed)), part)
        changes |= {f"bronze_{feed}": bronze} | _validated_parts(journal, feed, bronze.read())
    journal.commit(changes)


def apply_landed_batches(journal: Journal, lines: DataFrame, feeds: tuple[str, ...] = tuple(FEEDS)) -> DataFrame:
    """Bring the layers of ``feeds`` up to date with the batches of landed ``lines``; what each batch added.

    Only rows of these batches are read and written, and a batch that was applied before is
    replaced. If there is a scorecard, the days that the batches touch, late rows included, are
    derived again as part of the same change. Asset ages depend on the newest asset file of all, so silver assets, a small
    table, are derived again. One row for each feed and batch with rows: feed, batch,
    landed_rows, silver_rows, quarantined_rows, dates_touched (null for assets) and
    silver_total_rows, the rows of the feed's silver table afterwards.
    """
    changes: dict[str, Staged] = {}
    replaced: dict[str, list[str | None]] = {}
    for feed in feeds:
        parsed = landing.parse_lines(landing.feed_lines(lines, feed), feed)
        bronze = journal.stage(parsed.select(*_bronze_columns(feed), F.col("batch").alias(PART)), F.col(PART))
        if not bronze.parts:
            continue
        rows = bronze.read()
        if feed == "grid_assets":
            before = f"bronze_{feed}"
            rows = rows.unionByName(journal.read(before, [p for p in journal.parts(before) if p not in bronze.parts]))
        changes |= {f"bronze_{feed}": bronze} | _validated_parts(journal, feed, rows)
        # A batch may have had valid or rejected rows before, and have none now.
        replaced |= {f"{layer}_{feed}": list(bronze.parts) for layer in ("silver", "quarantine")}
    if journal.parts(SCORECARD):
        changes[SCORECARD], replaced[SCORECARD] = _days_again(journal, {f: replaced.get(f"silver_{f}", []) for f in SCORED}, changes)
    journal.commit(changes, replaced)
    return _batch_report(journal, {feed: list(changes[f"bronze_{feed}"].parts) for feed in feeds if f"bronze_{feed}" in changes})


def _batch_report(journal: Journal, batches: dict[str, list[str | None]]) -> DataFrame:
    shape = "feed string, batch string, landed_rows long, silver_rows long, quarantined_rows long, dates_touched long, silver_total_rows long"
    out = journal.spark.createDataFrame([], shape)
    for feed, parts in batches.items():
        def counts(layer: str, *more: Column) -> DataFrame:
            return journal.read(f"{layer}_{feed}", parts).groupBy(PART).agg(F.count("*").alias(layer), *more)

        days = F.count_distinct(DATES[feed]) if feed in DATES else F.lit(None)
        found = counts("bronze").join(counts("silver", days.cast("long").alias("days")), PART, "left").join(counts("quarantine"), PART, "left")
        found = found.fillna(0, ["silver", "quarantine", *(["days"] if feed in DATES else [])])
        total = journal.read(f"silver_{feed}").agg(F.count("*"))
        out = out.union(found.select(F.lit(feed), PART, "bronze", "silver", "quarantine", "days", total.scalar()))
    return out


def _day(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd")


def write_scorecard(journal: Journal) -> None:
    """Derive the daily scorecard from all silver readings and outages."""
    kpis = gold.executive_kpis(journal.read("silver_meter_readings"), journal.read("silver_outage_events"))
    journal.commit({SCORECARD: journal.stage(kpis, _day("metric_date"))}, {SCORECARD: list(journal.parts(SCORECARD))})


def read_scorecard(journal: Journal) -> DataFrame:
    return journal.read(SCORECARD).drop(PART)


def _days_again(journal: Journal, gone: dict[str, list[str | None]], new: dict[str, Staged]) -> tuple[Staged, list[str | None]]:
    """The scorecard of the days that a change touches, and these days.

    ``gone`` names the silver parts of each feed that the change removes or replaces, ``new``
    has the staged ones by table.
    """
    days: set[date | None] = set()
    after = {}
    for feed in SCORED:
        table = f"silver_{feed}"
        touched = journal.read(table, gone[feed])
        after[feed] = journal.read(table, [p for p in journal.parts(table) if p not in gone[feed]])
        if table in new:
            touched, after[feed] = touched.unionByName(new[table].read()), after[feed].unionByName(new[table].read())
        days |= {row[0] for row in touched.select(DATES[feed]).distinct().collect()}
    known = [d for d in days if d is not None]
    # The files of a part are sorted by date: the filter skips those without these days.
    of_days = lambda feed: after[feed].where(F.col(DATES[feed]).isin(known) | (F.col(DATES[feed]).isNull() & F.lit(None in days)))
    kpis = gold.executive_kpis(*map(of_days, SCORED))
    return journal.stage(kpis, _day("metric_date")), [None if d is None else d.isoformat() for d in days]


def withdraw_batch(journal: Journal, batch: str) -> None:
    """Take the readings and outages of ``batch`` out of every layer and correct the scorecard.

    Only the days that the batch has valid rows of are derived again. Copies that other
    batches brought stay. A batch that isn't there, or not any more, changes nothing.
    """
    tables = [f"{layer}_{feed}" for feed in SCORED for layer in ("bronze", "silver", "quarantine")]
    removed = {t: [batch] for t in tables if batch in journal.parts(t)}
    if removed:
        days_again, removed[SCORECARD] = _days_again(journal, {feed: [batch] for feed in SCORED}, {})
        journal.commit({SCORECARD: days_again}, removed)
