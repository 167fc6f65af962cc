"""Table specifications for the five school record tables.

A single small spec (name, stored table, key, ID prefix, typed columns)
replaces per-table code: every operator in the library takes a spec and
works on any of the five tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {"string": T.StringType(), "date": T.DateType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class TableSpec:
    """One keyed record table.

    ``name`` is the logical table name used in requests and uploads
    (``student``), ``stored`` the name of its stored table (``students``),
    ``prefix`` the letter that starts generated keys and ``columns`` the
    ordered ``(name, type)`` pairs, key first.
    """

    name: str
    stored: str
    prefix: str
    columns: tuple[tuple[str, str], ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_names(self) -> list[str]:
        """Non-key columns in table order."""
        return [c for c, _ in self.columns if c != self.key]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def date_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "date"]

    @property
    def double_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "double"]

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "string"]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


STUDENT = TableSpec(
    "student",
    "students",
    "S",
    (
        ("student_id", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("date_of_birth", "date"),
        ("gender", "string"),
        ("address", "string"),
        ("parent_id", "string"),
        ("teacher_id", "string"),
    ),
)

PARENT = TableSpec(
    "parent",
    "parents",
    "P",
    (
        ("parent_id", "string"),
        ("name", "string"),
        ("phone_number", "string"),
        ("email", "string"),
        ("address", "string"),
    ),
)

TEACHER = TableSpec(
    "teacher",
    "teachers",
    "T",
    (
        ("teacher_id", "string"),
        ("name", "string"),
        ("email", "string"),
        ("phone_number", "string"),
        ("class_id", "string"),
    ),
)

CLASS = TableSpec(
    "class",
    "class_sections",
    "C",
    (
        ("class_id", "string"),
        ("class_name", "string"),
        ("grade_level", "string"),
        ("teacher_id", "string"),
        ("room_number", "string"),
        ("schedule", "string"),
    ),
)

ASSESSMENT = TableSpec(
    "assessment",
    "assessments",
    "A",
    (
        ("assessment_id", "string"),
        ("student_id", "string"),
        ("assessment_name", "string"),
        ("assessment_date", "date"),
        ("assessment_score", "double"),
        ("assessment_notes", "string"),
    ),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (STUDENT, PARENT, TEACHER, CLASS, ASSESSMENT)}
ALL_SPECS: tuple[TableSpec, ...] = (STUDENT, PARENT, TEACHER, CLASS, ASSESSMENT)


def spec_for(name: str) -> TableSpec:
    """Look a spec up by logical name (``student``) or stored name (``students``)."""
    if name in SPECS:
        return SPECS[name]
    for spec in ALL_SPECS:
        if spec.stored == name:
            return spec
    raise KeyError(f"unknown record table {name!r}")
