"""Spark-native engine for loading, cleaning, reconciling and searching keyed
school record tables (students, parents, teachers, classes, assessments)."""

from rollbook.specs import ALL_SPECS, ASSESSMENT, CLASS, PARENT, SPECS, STUDENT, TEACHER, TableSpec

__all__ = ["ALL_SPECS", "ASSESSMENT", "CLASS", "PARENT", "SPECS", "STUDENT", "TEACHER", "TableSpec"]
