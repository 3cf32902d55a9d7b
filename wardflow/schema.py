"""Declared table specifications for the hospital data model.

Each table has a fixed schema, a primary key (its first column), optional unique
natural keys, string length limits, named CHECK rules, foreign keys and column
defaults.  Loading, validation and table changes all read these specs, so a rule
is declared once and enforced the same way everywhere.

Spark's Parquet tables do not enforce keys or CHECK clauses, so every rule here
is enforced by the jobs in ``wardflow.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` of a child table to ``parent_column`` of ``parent``."""

    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Check:
    """A named CHECK rule; ``expr`` builds the boolean column.  NULL passes."""

    name: str
    columns: tuple[str, ...]
    kind: str  # "in" or "ge" or "ge_col"
    args: tuple = ()

    def expr(self) -> Column:
        if self.kind == "in":
            return F.col(self.columns[0]).isin(*self.args)
        if self.kind == "ge":
            return F.col(self.columns[0]) >= F.lit(self.args[0])
        if self.kind == "ge_col":
            return F.col(self.columns[0]) >= F.col(self.columns[1])
        raise ValueError(f"unknown check kind {self.kind}")


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    lengths: dict = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def pkey_rule(self) -> str:
        return f"{self.name}_pkey"

    def unique_rule(self, column: str) -> str:
        return f"{self.name}_{column}_key"


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)

# The three appointment statuses: scheduled, completed, cancelled.
APPOINTMENT_STATUSES = ("Programada", "Completada", "Cancelada")
SCHEDULED, COMPLETED, CANCELLED = APPOINTMENT_STATUSES
# The three room types: general ward, intensive care, private.
ROOM_TYPES = ("General", "UCI", "Privada")
GENERAL_ROOM, ICU_ROOM, PRIVATE_ROOM = ROOM_TYPES
# Allowed patient genders.
GENDERS = ("M", "F", "O")

DEPARTMENTS = TableSpec(
    name="departments",
    schema=_schema(("department_id", LONG), ("name", STR), ("location", STR), ("is_active", BOOL)),
    required=("department_id", "name"),
    unique=("name",),
    lengths={"name": 100, "location": 50},
    defaults={"is_active": True},
)

DOCTORS = TableSpec(
    name="doctors",
    schema=_schema(
        ("doctor_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("license_number", STR),
        ("hire_date", DATE),
        ("department_id", LONG),
    ),
    required=("doctor_id", "first_name", "last_name", "license_number", "department_id"),
    unique=("license_number",),
    lengths={"first_name": 50, "last_name": 50, "license_number": 20},
    foreign_keys=(ForeignKey("fk_doctor_dept", "department_id", "departments", "department_id"),),
    defaults={"hire_date": "current_date"},
)

PATIENTS = TableSpec(
    name="patients",
    schema=_schema(
        ("patient_id", LONG),
        ("dni", STR),
        ("first_name", STR),
        ("last_name", STR),
        ("birth_date", DATE),
        ("gender", STR),
        ("email", STR),
    ),
    required=("patient_id", "dni", "first_name", "last_name", "birth_date"),
    unique=("dni",),
    lengths={"dni": 20, "first_name": 50, "last_name": 50, "gender": 1, "email": 100},
    checks=(Check("chk_patient_gender", ("gender",), "in", GENDERS),),
)

ROOMS = TableSpec(
    name="rooms",
    schema=_schema(("room_id", LONG), ("room_number", STR), ("room_type", STR), ("daily_rate", MONEY)),
    required=("room_id", "room_number", "room_type", "daily_rate"),
    unique=("room_number",),
    lengths={"room_number": 10, "room_type": 20},
    checks=(
        Check("chk_room_type", ("room_type",), "in", ROOM_TYPES),
        Check("chk_room_price", ("daily_rate",), "ge", (0,)),
    ),
)

APPOINTMENTS = TableSpec(
    name="appointments",
    schema=_schema(
        ("appointment_id", LONG),
        ("date_time", TS),
        ("status", STR),
        ("patient_id", LONG),
        ("doctor_id", LONG),
        ("recorded_at", TS),
    ),
    required=("appointment_id", "date_time", "patient_id", "doctor_id"),
    lengths={"status": 20},
    checks=(Check("chk_app_status", ("status",), "in", APPOINTMENT_STATUSES),),
    foreign_keys=(
        ForeignKey("fk_app_patient", "patient_id", "patients", "patient_id"),
        ForeignKey("fk_app_doctor", "doctor_id", "doctors", "doctor_id"),
    ),
    defaults={"status": SCHEDULED},
)

ADMISSIONS = TableSpec(
    name="admissions",
    schema=_schema(
        ("admission_id", LONG),
        ("admission_date", TS),
        ("discharge_date", TS),
        ("diagnosis", STR),
        ("patient_id", LONG),
        ("room_id", LONG),
        ("doctor_id", LONG),
    ),
    required=("admission_id", "diagnosis", "patient_id", "room_id", "doctor_id"),
    checks=(Check("chk_dates", ("discharge_date", "admission_date"), "ge_col"),),
    foreign_keys=(
        ForeignKey("fk_adm_patient", "patient_id", "patients", "patient_id"),
        ForeignKey("fk_adm_room", "room_id", "rooms", "room_id"),
        ForeignKey("fk_adm_doctor", "doctor_id", "doctors", "doctor_id"),
    ),
    defaults={"admission_date": "current_timestamp"},
)

# Derived tables written by the change jobs.
AUDIT_CANCELLED = TableSpec(
    name="audit_cancelled_appointments",
    schema=_schema(
        ("audit_id", LONG),
        ("original_appt_id", LONG),
        ("cancel_date", TS),
        ("patient_full_name", STR),
        ("doctor_full_name", STR),
        ("scheduled_date", TS),
    ),
    required=("audit_id",),
    lengths={"patient_full_name": 100, "doctor_full_name": 100},
    defaults={"cancel_date": "current_timestamp"},
)

BUDGET_PROJECTIONS = TableSpec(
    name="budget_projections",
    schema=_schema(
        ("projection_id", LONG),
        ("room_number", STR),
        ("base_rate", MONEY),
        ("tax_amount", MONEY),
        ("total_estimated", MONEY),
    ),
    required=("projection_id",),
    lengths={"room_number": 10},
)

APPOINTMENTS_ARCHIVE = TableSpec(
    name="appointments_archive",
    schema=_schema(
        ("appointment_id", LONG),
        ("date_time", TS),
        ("status", STR),
        ("patient_id", LONG),
        ("doctor_id", LONG),
        ("archived_at", TS),
    ),
    required=("appointment_id",),
    lengths={"status": 20},
    defaults={"archived_at": "current_timestamp"},
)

# Change feeds and request batches that arrive alongside the core tables.
APPOINTMENT_UPDATES_SCHEMA = _schema(
    ("appointment_id", LONG), ("status", STR), ("changed_at", TS), ("recorded_at", TS)
)
ROOM_UPDATES_SCHEMA = _schema(
    ("change_id", LONG), ("room_number", STR), ("room_type", STR), ("daily_rate", MONEY), ("received_at", TS)
)
INTAKE_REQUESTS_SCHEMA = _schema(
    ("request_id", LONG),
    ("dni", STR),
    ("first_name", STR),
    ("last_name", STR),
    ("birth_date", DATE),
    ("gender", STR),
    ("email", STR),
    ("requested_room_id", LONG),
    ("doctor_id", LONG),
    ("appointment_time", TS),
    ("diagnosis", STR),
    ("received_at", TS),
)
CLOSING_REQUESTS_SCHEMA = _schema(
    ("request_id", LONG), ("appointment_id", LONG), ("diagnosis", STR), ("received_at", TS)
)
ADMISSION_ORDERS_SCHEMA = _schema(
    ("order_id", LONG),
    ("room_number", STR),
    ("dni", STR),
    ("doctor_id", LONG),
    ("diagnosis", STR),
    ("ordered_at", TS),
)
ATTENDANCE_RECORDS_SCHEMA = _schema(
    ("record_id", LONG), ("appointment_id", LONG), ("attended", BOOL), ("recorded_at", TS)
)
PRICE_LIST_LINES_SCHEMA = _schema(
    ("line_id", LONG), ("room_number", STR), ("room_type", STR), ("daily_rate", STR), ("valid_from", STR)
)

# The six core tables in foreign-key order: every parent precedes its children.
CORE_TABLES: tuple[TableSpec, ...] = (DEPARTMENTS, ROOMS, PATIENTS, DOCTORS, APPOINTMENTS, ADMISSIONS)
DEPENDENT_TABLES: tuple[TableSpec, ...] = (AUDIT_CANCELLED, BUDGET_PROJECTIONS, APPOINTMENTS_ARCHIVE)

SPECS: dict[str, TableSpec] = {s.name: s for s in CORE_TABLES + DEPENDENT_TABLES}

FEED_SCHEMAS: dict[str, T.StructType] = {
    "appointment_updates": APPOINTMENT_UPDATES_SCHEMA,
    "room_updates": ROOM_UPDATES_SCHEMA,
    "intake_requests": INTAKE_REQUESTS_SCHEMA,
    "closing_requests": CLOSING_REQUESTS_SCHEMA,
    "admission_orders": ADMISSION_ORDERS_SCHEMA,
    "attendance_records": ATTENDANCE_RECORDS_SCHEMA,
    "price_list_lines": PRICE_LIST_LINES_SCHEMA,
}


def schema_of(name: str) -> T.StructType:
    if name in SPECS:
        return SPECS[name].schema
    return FEED_SCHEMAS[name]


def load_order() -> list[str]:
    """Core table names with every parent before its children."""
    done: list[str] = []
    pending = list(CORE_TABLES)
    while pending:
        for spec in pending:
            if all(fk.parent in done or fk.parent == spec.name for fk in spec.foreign_keys):
                done.append(spec.name)
                pending.remove(spec)
                break
        else:
            raise ValueError("foreign keys form a cycle")
    return done
