"""Exception ledger: which records fail which rules, since when, and when they were mended.

A check appends what it found and never rewrites what is there: one row per failing
(rule, record) and, if it looked at some records only, one mark per record it looked at.
A log row per rule then makes the check count; rows of a check that broke off before
are never read. Reading folds the rows of each (rule, record):

* failures in checks that follow one another are one exception, open since the first;
* the first check that looked at the record and found nothing wrong resolves it;
* a failure after that is a new exception.

A check of all records resolves exceptions of records that are gone as well.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

OPEN = "Open"
RESOLVED = "Resolved"
#: Scope of a check that looked at all records, and of one that looked at none.
EVERY_RECORD, NO_RECORD = -1, -2

LEDGER_SCHEMA = (
    "rule_id bigint, object_name string, check_name string, severity string, record_id string, "
    "exception_value string, etl_run_id bigint, status string, first_detected_run int, last_detected_run int, "
    "resolved_run int, first_detected_at timestamp, last_detected_at timestamp, resolved_at timestamp"
)
LEDGER_COLUMNS = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
#: What a check found: a failure, or with rule_id null the mark of a record that the rules of `scope` looked at.
FOUND_SCHEMA = "object_name string, record_id string, etl_run_id bigint, scope int, rule_id bigint, exception_value string"
FOUND_COLUMNS = [c.split()[0] for c in FOUND_SCHEMA.split(", ")]
_PAIR = ["rule_id", "object_name", "record_id"]


@dataclass
class Check:
    """One rule's part in a check, and where the rule stands after it."""

    rule_id: int
    object_name: str
    check_name: str
    severity: str | None
    scope: int = EVERY_RECORD
    status: str | None = None
    rows_checked: int = 0
    failed_count: int = 0
    error: str | None = None
    cursor: str | None = None
    calls: int = 0
    signature: str | None = None
    review_pending: bool = False


LOG_SCHEMA = ("seq int, checked_at timestamp, folder string, rule_id bigint, object_name string, check_name string, severity string, "
              "scope int, status string, rows_checked bigint, failed_count bigint, error string, cursor string, calls int, "
              "signature string, review_pending boolean")


class ExceptionLedger:
    """The ledger in a folder of its own. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame | None:
        """A row per rule and committed check, or per rule and batch where a check went through several."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def last_check(self) -> int:
        """Number of the last committed check, 0 before the first."""
        log = self.log()
        return 0 if log is None else log.agg(F.max("seq")).first()[0] or 0

    def write(self, found: DataFrame, seq: int, at: dt.datetime) -> str:
        """Stores what check `seq` found in a new folder and names it; the rows count once they are committed."""
        folder = f"check-{uuid.uuid4().hex}"
        stamp = [c for c in found.columns if c == "stamp"]
        found.select(F.lit(seq).alias("seq"), F.lit(at).alias("at"), *FOUND_COLUMNS, *stamp).write.parquet(f"{self.root}/{folder}")
        return folder

    def found(self, *folders: str) -> DataFrame:
        """Rows of checks; `stamp` is null where a check did not go by batches."""
        return self.spark.read.schema(f"seq int, at timestamp, {FOUND_SCHEMA}, stamp bigint").parquet(*[f"{self.root}/{f}" for f in folders])

    def commit(self, checks: list[Check], seq: int, at: dt.datetime, folder: str | None = None) -> None:
        """Makes a check count: its rows and the new standing of its rules, in one appended file."""
        rows = [(seq, at, folder, *astuple(c)) for c in checks]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def read(self) -> DataFrame | None:
        """Every exception, open or resolved; None before the first check."""
        log = self.log()
        if log is None:
            return None
        folders = [r.folder for r in log.where("folder is not null").select("folder").distinct().collect()]
        return fold(self.found(*folders), log) if folders else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def open(self) -> DataFrame:
        """Open exceptions; none before the first check."""
        ledger = self.read()
        return self.spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger.where(F.col("status") == OPEN)


def fold(found: DataFrame, log: DataFrame) -> DataFrame:
    """Exceptions from the rows of all checks and the log that says which rules took part.

    The log is small: a row per rule and check. Rows of one (rule, record) meet by
    that pair, so a rule that fails everywhere is spread like its records.
    """
    check = F.struct("seq", "scope", F.col("checked_at").alias("at"))
    looked = F.coalesce("status", F.lit("")) != "ERROR"
    rules = log.groupBy("rule_id").agg(
        F.max_by(F.struct("check_name", "severity"), "seq").alias("rule"),
        F.array_sort(F.collect_set(F.when(looked & (F.col("scope") != NO_RECORD), check))).alias("checks"))
    marks = found.where("rule_id is null").groupBy("object_name", "record_id").agg(
        F.collect_set(F.struct("seq", "scope")).alias("marks"))
    failures = found.where("rule_id is not null").drop("scope").join(F.broadcast(rules), "rule_id").join(
        marks, ["object_name", "record_id"], "left").withColumn("failed", F.collect_set("seq").over(Window.partitionBy(*_PAIR)))

    def mended(c: Column) -> Column:
        seen = (c["scope"] == EVERY_RECORD) | F.coalesce(F.array_contains("marks", F.struct(c["seq"], c["scope"])), F.lit(False))
        return (c["seq"] > F.col("seq")) & seen & ~F.array_contains("failed", c["seq"])

    rows = failures.withColumn("mended", F.array_min(F.filter("checks", mended)))
    first, last = F.struct("seq", "at"), F.struct("seq", "at", "exception_value", "etl_run_id")
    return rows.groupBy(*_PAIR, "mended").agg(
        F.first("rule").alias("rule"), F.min(first).alias("first"), F.max(last).alias("last")).select(
        "rule_id", "object_name", "rule.check_name", "rule.severity", "record_id", "last.exception_value", "last.etl_run_id",
        F.when(F.col("mended").isNull(), OPEN).otherwise(RESOLVED).alias("status"),
        F.col("first.seq").alias("first_detected_run"), F.col("last.seq").alias("last_detected_run"), F.col("mended.seq").alias("resolved_run"),
        F.col("first.at").alias("first_detected_at"), F.col("last.at").alias("last_detected_at"), F.col("mended.at").alias("resolved_at"))
