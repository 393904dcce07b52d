"""Entity specifications.

Every operator in the library is written once and driven by an ``EntitySpec``:
adding a fourth entity means adding a spec, not new operator code.

A spec names the source table, its key and message key, the topic it is
published to, how a source row is classified into an event type, which stage
columns exist with which JSON typing rule, and the value rules of the source
table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A business column of a stage table and how its JSON value is typed.

    kind is one of:
        long     JSON integer, number (fraction dropped), true/false or integer text
        money    number or decimal text, DECIMAL(precision, 2), rounded half away from zero
        integer  number rounded half away from zero, or integer text (INT)
        text     string (numbers and booleans as their JSON text), at most ``width`` characters without
                 trailing spaces; without a ``width``, text of any length is kept exactly
        date     'YYYY-MM-DD' text of a real calendar date
    """

    name: str
    kind: str
    width: int | None = None
    precision: int | None = None
    required: bool = True

    @property
    def spark_type(self) -> str:
        return {
            "long": "bigint",
            "money": f"decimal({self.precision},2)",
            "integer": "int",
            "text": "string",
            "date": "date",
        }[self.kind]


@dataclass(frozen=True)
class EntitySpec:
    """Description of one ingested entity."""

    entity: str  # plural name used in routing and reports: 'transactions'
    object_name: str  # singular name used in error messages: 'transaction'
    source_schema: str
    source_table: str  # table name inside the source schema
    id_column: str
    key_column: str  # business column used as the message key
    event_types: tuple[str, ...]
    fields: tuple[Field, ...]  # stage business columns, in stage column order
    allowed_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()  # columns that must be > 0
    non_negative: tuple[str, ...] = ()  # columns that must be >= 0
    default_status: str = ""
    date_column: str | None = None
    amount_column: str = "amount"
    time_column: str = "created_at"  # source column that gives the event time
    audit_columns: tuple[str, ...] = ("created_at", "updated_at")  # source columns after the business columns
    file_name: str | None = None  # name of the source table in a table folder, if not schema_table

    @property
    def topic(self) -> str:
        return f"{self.source_schema}.{self.source_table}"

    @property
    def source_name(self) -> str:
        """File name of the source table in a table folder."""
        return self.file_name or f"{self.source_schema}_{self.source_table}"

    @property
    def stage_name(self) -> str:
        return f"stage_{self.source_table}"

    @property
    def source_columns(self) -> list[str]:
        return [f.name for f in self.fields] + list(self.audit_columns)

    @property
    def stage_columns(self) -> list[str]:
        return [f.name for f in self.fields] + list(STAGE_TAIL)

    @property
    def stage_ddl(self) -> str:
        """Schema of the stage table as a DDL string."""
        cols = [f"{f.name} {f.spark_type}" for f in self.fields]
        cols += [f"{name} {kind}" for name, kind in zip(STAGE_TAIL, STAGE_TAIL_TYPES)]
        return ", ".join(cols)

    @property
    def compared_columns(self) -> list[str]:
        """Business columns other than the id, in stage order."""
        return [f.name for f in self.fields if f.name != self.id_column]

    def event_type(self, status: Column) -> Column:
        """Event type published for a source row with the given status; the first of its types if no rule says otherwise."""
        rule = _EVENT_TYPE_RULES.get(self.entity)
        return rule(status) if rule else F.lit(self.event_types[0])


# Columns every stage table has after its business columns.
STAGE_TAIL = ("event_timestamp", "kafka_topic", "partition_id", "kafka_offset", "loaded_at")
STAGE_TAIL_TYPES = ("timestamp", "string", "int", "bigint", "timestamp")

# Envelope constants written by the extraction jobs.
SOURCE_SYSTEM = "CORE_BANKING"

_EVENT_TYPE_RULES = {
    # Every transaction is announced as created, whatever its status.
    "transactions": lambda status: F.lit("TRANSACTION_CREATED"),
    # Only a completed payment is announced as completed; failed and cancelled fall through.
    "payments": lambda status: F.when(status == "COMPLETED", "PAYMENT_COMPLETED").otherwise(
        "PAYMENT_CREATED"
    ),
    # Approved or active credit is announced as approved; rejected and closed fall through.
    "credit": lambda status: F.when(status.isin("APPROVED", "ACTIVE"), "CREDIT_APPROVED").otherwise(
        "CREDIT_REQUESTED"
    ),
}

TRANSACTIONS = EntitySpec(
    entity="transactions",
    object_name="transaction",
    source_schema="core",
    source_table="transactions",
    id_column="transaction_id",
    key_column="account_id",
    event_types=("TRANSACTION_CREATED",),
    fields=(
        Field("transaction_id", "long"),
        Field("account_id", "long"),
        Field("transaction_type", "text", width=30),
        Field("amount", "money", precision=18),
        Field("currency", "text", width=3),
        Field("status", "text", width=20),
        Field("booking_date", "date"),
    ),
    # Value rules of the source table.
    allowed_values={
        "transaction_type": ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "FEE"),
        "status": ("PENDING", "COMPLETED", "REJECTED", "CANCELLED"),
    },
    positive=("amount",),
    default_status="PENDING",
    date_column="booking_date",
)

PAYMENTS = EntitySpec(
    entity="payments",
    object_name="payment",
    source_schema="core",
    source_table="payments",
    id_column="payment_id",
    key_column="debtor_account",
    event_types=("PAYMENT_CREATED", "PAYMENT_COMPLETED"),
    fields=(
        Field("payment_id", "long"),
        Field("debtor_account", "long"),
        Field("creditor_account", "long"),
        Field("payment_method", "text", width=30),
        Field("amount", "money", precision=18),
        Field("currency", "text", width=3),
        Field("status", "text", width=20),
        Field("execution_date", "date"),
    ),
    allowed_values={
        "payment_method": ("SEPA", "INSTANT", "CARD", "DIRECT_DEBIT"),
        "status": ("CREATED", "PROCESSING", "COMPLETED", "FAILED", "CANCELLED"),
    },
    positive=("amount",),
    default_status="CREATED",
    date_column="execution_date",
)

CREDIT = EntitySpec(
    entity="credit",
    object_name="credit",
    source_schema="core",
    source_table="credit",
    id_column="credit_id",
    key_column="customer_id",
    event_types=("CREDIT_REQUESTED", "CREDIT_APPROVED"),
    fields=(
        Field("credit_id", "long"),
        Field("customer_id", "long"),
        Field("credit_type", "text", width=30),
        Field("requested_amount", "money", precision=18),
        Field("approved_amount", "money", precision=18, required=False),
        Field("currency", "text", width=3),
        Field("interest_rate", "money", precision=5, required=False),
        Field("term_months", "integer", required=False),
        Field("status", "text", width=20),
    ),
    allowed_values={
        "credit_type": ("PERSONAL", "MORTGAGE", "CAR", "OVERDRAFT"),
        "status": ("REQUESTED", "UNDER_REVIEW", "APPROVED", "REJECTED", "ACTIVE", "CLOSED"),
    },
    positive=("requested_amount", "term_months"),
    non_negative=("approved_amount", "interest_rate"),
    default_status="REQUESTED",
    date_column=None,
    amount_column="requested_amount",
)

SPECS: tuple[EntitySpec, ...] = (TRANSACTIONS, PAYMENTS, CREDIT)
SPECS_BY_ENTITY = {s.entity: s for s in SPECS}


def entity_of(event_type: Column, specs: tuple[EntitySpec, ...] = SPECS) -> Column:
    """Entity an event type routes to, or null for any other type."""
    expr = None
    for spec in specs:
        cond = event_type.isin(*spec.event_types)
        expr = F.when(cond, spec.entity) if expr is None else expr.when(cond, spec.entity)
    return expr


# Declared widths of raw-table text columns.
RAW_WIDTHS = {"event_id": 100, "event_type": 100, "kafka_topic": 200, "processing_status": 20}
STAGE_TOPIC_WIDTH = 200
