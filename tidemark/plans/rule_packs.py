"""Ready-made rules for donations, sponsorships, funds, campaigns and contacts that need no catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import ledger as L
from tidemark.operators import rules as R
from tidemark.plans.rule_jobs import full_run
from tidemark.session import new_work_dir
from tidemark.sources.lake import read_tables


def _is(c: str, *values: str) -> Column:
    return F.coalesce(X.folded(c).isin(*values), F.lit(False))


def donation_rules() -> list[R.Rule]:
    """Recurring donations: days, amounts and counts. Sponsorships: status, flag and links agree."""
    rd, sp = ("recurring_donation", "raw_recurring_donation"), ("sponsorship", "raw_sponsorship")

    def on() -> Column:
        return X.is_on("IsActive__c")

    def ended() -> Column:
        return _is("Status__c", "terminated", "closed", "inactive")

    return [
        R.in_range(5006, *rd, "RD-006", "npsp__Day_of_Month__c", 1, 31, X.PLAIN_INTEGER_RE, ("last_day",)),
        R.valid_number(5016, *rd, "RD-016", "npe03__Paid_Amount__c"),
        R.valid_number(5017, *rd, "RD-017", "Total_Donation_Amount__c"),
        R.valid_number(5018, *rd, "RD-018", "npe03__Amount__c"),
        R.valid_number(5019, *rd, "RD-019", "npe03__Installment_Amount__c"),
        R.in_range(5020, *rd, "RD-020", "Number_of_Failed_Payments__c", 0),
        R.required_when(5104, *sp, "SP-004", on, "Orphan__c", reads=("IsActive__c",)),
        R.forbid(5105, *sp, "SP-005", lambda: (_is("Status__c", "active") & ~on()) | (ended() & on()),
                 "Status__c", "IsActive__c"),
        R.required_when(5106, *sp, "SP-006", on, "Recurring_Donation__c", reads=("IsActive__c",)),
        R.required_when(5108, *sp, "SP-008", lambda: ended() | ~on(), "Sponsorship_Deactivation_Reason__c",
                        reads=("Status__c", "IsActive__c")),
    ]


def fund_rules() -> list[R.Rule]:
    """Funds: what an active fund needs and what a closed one must not hold. Campaigns and contacts: links and texts."""
    gau, cam, con = ("item_gau", "raw_gau"), ("campaign", "raw_campaign"), ("contact", "raw_contact")
    active = "npsp__Active__c"

    def on() -> Column:
        return X.is_on(active)

    def holds_money() -> Column:
        return X.is_off(active) & (F.coalesce(X.plain_decimal("Total_Zakat_Credit__c", 38, 2) > 0, F.lit(False))
                                   | (X.plain_decimal("Total_Non_Zakat_Credit__c", 38, 2) > 0))

    return [
        R.required_when(5205, *gau, "GAU-005", on, "CurrencyIsoCode", reads=(active,)),
        R.required_when(5210, *gau, "GAU-010", lambda: on() & ~_is("Product_Type__c", "pledge"), "Country__c",
                        reads=(active, "Product_Type__c")),
        R.forbid(5211, *gau, "GAU-011",
                 lambda: on() & (X.blank("Status__c") | _is("Status__c", "inactive", "closed", "archived")),
                 "Status__c", active),
        R.required_when(5219, *gau, "GAU-019", on, "Status__c", reads=(active,)),
        R.forbid(5218, *gau, "GAU-018",
                 lambda: on() & _is("Product_Type__c", "sponsorship", "ticket") & X.is_off("Allow_Single__c")
                 & X.is_off("Allow_Recurring__c"),
                 "Product_Type__c", active, "Allow_Single__c", "Allow_Recurring__c"),
        R.required(5221, *gau, "GAU-021", "Total_Zakat_Credit__c", strict_null=True),
        R.required(5222, *gau, "GAU-022", "Total_funds_available_sadaqa__c", strict_null=True),
        R.required(5223, *gau, "GAU-023", "Total_funds_available_zakat__c", strict_null=True),
        R.valid_number(5225, *gau, "GAU-025", "Total_Zakat_Credit__c"),
        R.valid_number(5226, *gau, "GAU-026", "npsp__Total_Allocations__c"),
        R.forbid(5231, *gau, "GAU-VR-001", holds_money, "Total_Zakat_Credit__c", "Total_Non_Zakat_Credit__c", active),
        R.self_references(5310, *cam, "CAM-010", "ParentId"),
        R.in_range(5315, *cam, "CAM-015", "Year__c", 2000, 2027, r"^[0-9]{4}$"),
        R.required(5404, *con, "CON-004", "MailingStreet", "MailingCity", "MailingPostalCode", "MailingCountry"),
        R.forbids(5433, *con, "CON-VR-003", "Guardian_ID__c", ","),
    ]


def run_pack(spark: SparkSession, base: str, rules: list[R.Rule], work: str) -> DataFrame:
    """Run a pack over current rows; results and ledger are kept in ``work``. Returns its open failures."""
    tables = read_tables(spark, base, sorted({r.source_view for r in rules}))
    full_run(spark, E.prepare(rules, tables, spark), work)
    return L.ExceptionLedger(spark, f"{work}/ledger").open().select("check_name", "record_id", "object_name")


def donation_rule_pack(spark: SparkSession, base: str) -> DataFrame:
    """Current donations and sponsorships that fail a rule of the pack."""
    return run_pack(spark, base, donation_rules(), new_work_dir(spark, "donation_rule_pack"))


def fund_rule_pack(spark: SparkSession, base: str) -> DataFrame:
    """Current funds, campaigns and contacts that fail a rule of the pack."""
    return run_pack(spark, base, fund_rules(), new_work_dir(spark, "fund_rule_pack"))
