"""Cleaning: canonical values beside raw text, review flags, gated upserts and alerts.

Nothing here drops a row: a doubtful value is kept, typed where possible, and
the row is flagged REVIEW with the reasons in a fixed order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators.staging import KEY, STAMP
from tidemark.store import SnapshotStore, cursor_lit, max_cursor

# Standard campaign status picklist: canonical key -> display value.
STATUS_PICKLIST = {
    "in progress": "In Progress",
    "completed": "Completed",
    "planned": "Planned",
    "aborted": "Aborted",
}
STATUS_DEFAULT = "Aborted"


def status_key(c: str | Column) -> Column:
    """Lower-case, tabs to spaces, two passes of double-space collapse, trim. NULL stays NULL."""
    v = F.regexp_replace(F.lower(X.col(c)), "\t", " ")
    v = F.replace(v, F.lit("  "), F.lit(" "))
    v = F.replace(v, F.lit("  "), F.lit(" "))
    return F.trim(v)


def status_known(key: Column) -> Column:
    return key.isin(*STATUS_PICKLIST)


def status_clean(key: Column) -> Column:
    """Canonical status: picklist value, the default for NULL or empty keys, else the key itself."""
    out = F.when(key.isNull() | (key == ""), F.lit(STATUS_DEFAULT))
    for k, v in STATUS_PICKLIST.items():
        out = out.when(key == k, F.lit(v))
    return out.otherwise(key)


@dataclass(frozen=True)
class CampaignCleanSpec:
    """Columns of the campaign clean layer."""

    status: str = "Status"
    currency: str = "CurrencyIsoCode"
    active: str = "IsActive"
    start: str = "StartDate"
    end: str = "EndDate"
    year: str = "Year__c"
    name: str = "Name"


def standardize(df: DataFrame, spec: CampaignCleanSpec = CampaignCleanSpec()) -> DataFrame:
    """Typed values beside the raw text; the year always comes from the start date."""
    key = status_key(spec.status)
    start = X.iso_date(spec.start)
    return df.withColumns({
        "Status_raw": F.col(spec.status),
        "status_key": key,
        "Status_clean": status_clean(key),
        "status_known": status_known(key),
        "CurrencyIsoCode_raw": F.col(spec.currency),
        "CurrencyIsoCode_clean": F.nullif(F.upper(F.trim(spec.currency)), F.lit("")),
        "IsActive_raw": F.col(spec.active),
        "IsActive_clean": X.to_boolean(spec.active),
        "StartDate_raw": F.col(spec.start),
        "StartDate_clean": start,
        "EndDate_raw": F.col(spec.end),
        "EndDate_clean": X.iso_date(spec.end),
        "Year_raw": F.col(spec.year),
        "Year_clean": F.year(start).cast("int"),
    })


def review_reasons(spec: CampaignCleanSpec = CampaignCleanSpec()) -> list[tuple[Column, str]]:
    """Review reasons in reporting order (expects the columns of ``standardize``)."""
    return [
        (X.blank(spec.name), "CAM-003 Name missing"),
        (F.col("StartDate_raw").isNotNull() & F.col("StartDate_clean").isNull(), "invalid StartDate"),
        (F.col("EndDate_raw").isNotNull() & F.col("EndDate_clean").isNull(), "invalid EndDate"),
        (F.col("StartDate_clean") > F.col("EndDate_clean"), "CAM-005 StartDate after EndDate"),
        (F.col("CurrencyIsoCode_clean").isNotNull() & ~F.col("CurrencyIsoCode_clean").rlike("^[A-Z]{3}$"),
         "CAM-006 currency not a 3-letter code"),
        (F.col("status_key").isNotNull() & ~F.col("status_known"), "CAM-004 status not in standard picklist"),
        (F.col("IsActive_raw").isNotNull() & F.col("IsActive_clean").isNull(), "CAM-017 IsActive not boolean"),
    ]


def tag_review(df: DataFrame, spec: CampaignCleanSpec = CampaignCleanSpec()) -> DataFrame:
    """REVIEW with the joined reasons when any applies, else CLEAN; no row is dropped."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(text)) for cond, text in review_reasons(spec)]
    reason = F.nullif(F.concat_ws("; ", *parts), F.lit(""))
    return df.withColumn("review_reason", reason).withColumn(
        "clean_flag", F.when(F.col("review_reason").isNotNull(), F.lit("REVIEW")).otherwise(F.lit("CLEAN")))


CLEAN_COLUMNS = ["Id", "Name", "ParentId", "Type", "Region__c", "BudgetedCost", "ActualCost",
                 "Status_raw", "Status_clean", "CurrencyIsoCode_raw", "CurrencyIsoCode_clean",
                 "IsActive_raw", "IsActive_clean", "StartDate_raw", "StartDate_clean", "EndDate_raw",
                 "EndDate_clean", "Year_raw", "Year_clean", "SystemModstamp", "clean_flag", "review_reason"]


def clean_rows(current: DataFrame) -> DataFrame:
    """Clean-layer rows of current campaigns (key in ``Id``), without the audit times."""
    tagged = tag_review(standardize(current))
    return tagged.withColumn("Id", F.col(KEY)).select(*CLEAN_COLUMNS, STAMP)


def refresh_clean(store: SnapshotStore, current: DataFrame, gate_open: bool, now: Column,
                  full_rebuild: bool = False) -> dict:
    """Gated keyed upsert of the clean table, committed with its cursor.

    When the gate is closed nothing is written. Otherwise rows of current
    records whose stamp is past the clean cursor replace their old version
    (keeping ``clean_created_at``), records no longer current are removed, and
    the cursor moves to the newest stamp seen.
    """
    if not gate_open:
        return {"written": False, "reason": "blocked"}
    head = store.head()
    prev = None if (head is None or full_rebuild) else store.read()
    cursor = None if (head is None or full_rebuild) else head["cursor"]
    rows = clean_rows(current)
    changed = rows if cursor is None else rows.where(F.col(STAMP) > cursor_lit(cursor))
    if prev is None:
        out = changed.withColumn("clean_created_at", now).withColumn("clean_updated_at", now)
    else:
        created = prev.select("Id", F.col("clean_created_at").alias("_created"))
        upserts = (changed.join(created, "Id", "left")
                   .withColumn("clean_created_at", F.coalesce(F.col("_created"), now)).drop("_created")
                   .withColumn("clean_updated_at", now))
        kept = (prev.join(changed.select("Id"), "Id", "left_anti")
                .join(rows.select("Id"), "Id", "left_semi"))
        out = kept.unionByName(upserts.select(*kept.columns))
    new_cursor = max_cursor(current, STAMP)
    version = store.commit(out, cursor=new_cursor if new_cursor is not None else cursor)
    return {"written": True, "version": version}


ALERT_SCHEMA = ("object_name string, record_id string, check_name string, severity string, issue string, "
                "current_value string, cleaned boolean, alert_status string, created_at timestamp")


def won_exceeds_total() -> Column:
    """Whether a campaign's won amount exceeds its total amount; false unless both are numbers."""
    return F.coalesce(X.plain_decimal("AmountWonOpportunities") > X.plain_decimal("AmountAllOpportunities"), F.lit(False))


def excess_alerts(current: DataFrame, now: Column) -> DataFrame:
    """Alerts for campaigns whose won amount exceeds the total amount (both present)."""
    won = X.plain_decimal("AmountWonOpportunities")
    all_ = X.plain_decimal("AmountAllOpportunities")
    value = F.concat(F.lit("Won="), F.col("AmountWonOpportunities"), F.lit("; All="),
                     F.col("AmountAllOpportunities"), F.lit("; Excess="), (won - all_).cast("decimal(19,2)").cast("string"))
    return current.where(won_exceeds_total()).select(
        F.lit("Campaign").alias("object_name"), F.col(KEY).alias("record_id"), F.lit("CAM-008").alias("check_name"),
        F.lit("MEDIUM").alias("severity"),
        F.lit("AmountWonOpportunities exceeds AmountAllOpportunities").alias("issue"),
        value.alias("current_value"), F.lit(False).alias("cleaned"), F.lit("Open").alias("alert_status"),
        now.alias("created_at"),
    )


def sync_alerts(alerts: DataFrame | None, current: DataFrame, changed: DataFrame | None, now: Column,
                check_name: str = "CAM-008") -> DataFrame:
    """Drop the check's alerts for changed keys and re-insert those still failing.

    ``changed`` holds the changed keys in ``_key``; None means every key changed.
    """
    fresh = excess_alerts(current if changed is None else current.join(changed.select(KEY), KEY, "left_semi"), now)
    if alerts is None:
        return fresh
    other = alerts.where(F.col("check_name") != check_name)
    mine = alerts.where(F.col("check_name") == check_name)
    if changed is not None:
        kept = mine.join(changed.select(F.col(KEY).alias("record_id")), "record_id", "left_anti")
    else:
        kept = mine.limit(0)
    return other.unionByName(kept).unionByName(fresh)


def clean_impact(tagged: DataFrame) -> DataFrame:
    """Per cleaned field: totals by flag, values changed by cleaning, defaults applied."""
    def as_text(c: str) -> Column:
        return F.col(c).cast("string")

    fields = [
        ("Status", F.col("Status_raw"), F.col("Status_clean"),
         X.blank("Status_raw")),
        ("CurrencyIsoCode", F.col("CurrencyIsoCode_raw"), F.col("CurrencyIsoCode_clean"), F.lit(False)),
        ("IsActive", F.col("IsActive_raw"), as_text("IsActive_clean"), F.lit(False)),
        ("StartDate", F.col("StartDate_raw"), F.date_format("StartDate_clean", "yyyy-MM-dd"), F.lit(False)),
        ("EndDate", F.col("EndDate_raw"), F.date_format("EndDate_clean", "yyyy-MM-dd"), F.lit(False)),
    ]
    aggs = [F.count(F.lit(1)).alias("rows_total"),
            F.count_if(F.col("clean_flag") == "CLEAN").alias("rows_clean"),
            F.count_if(F.col("clean_flag") == "REVIEW").alias("rows_review")]
    for i, (_, raw, clean, dflt) in enumerate(fields):
        aggs.append(F.count_if(~raw.eqNullSafe(clean)).alias(f"_c{i}"))
        aggs.append(F.count_if(dflt).alias(f"_d{i}"))
    one = tagged.agg(*aggs)
    items = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"_c{i}").alias("changed"),
                               F.col(f"_d{i}").alias("defaulted")) for i, (name, *_rest) in enumerate(fields)])
    return one.select(
        "rows_total", "rows_clean", "rows_review", F.inline(items)
    ).select("field", *[F.col(c).cast("bigint") for c in ("rows_total", "rows_clean", "rows_review", "changed",
                                                         "defaulted")])
