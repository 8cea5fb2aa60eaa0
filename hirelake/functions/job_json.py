"""Expressions for extracting fields from job board JSON, whose schema varies between jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(_is_string(value), "string")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(_is_object(value), "object")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def label_entries(value: Column) -> Column:
    """Cast labels to an array, wrapping a string as one element. Other types return null."""
    return F.coalesce(
        value.try_cast("array<variant>"), F.when(_is_string(value), F.array(value))
    )


def department_name(entry: Column) -> Column:
    """Return a ``departments`` entry's ``name`` if it is an object, otherwise the entry as text."""
    return F.when(_is_object(entry), _get_string(entry, "$.name")).otherwise(
        _get_string(entry, "$")
    )


def office_location(entry: Column) -> Column:
    """Extract the location from an ``offices`` entry. The office name is not used as a fallback."""
    location = F.try_variant_get(entry, "$.location", "variant")
    return (
        F.when(_is_string(location), _get_string(location, "$"))
        .when(location.isNotNull(), _get_string(location, "$.name"))
        .when(~_is_object(entry), _get_string(entry, "$"))
    )


def first_department(departments: Column) -> Column:
    """Return the name of a job's first department, or null."""
    return department_name(F.get(label_entries(departments), 0))


def first_location(offices: Column) -> Column:
    """Return the location of a job's first office, or null."""
    return office_location(F.get(label_entries(offices), 0))


def _get_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def _is_string(value: Column) -> Column:
    """Check for a string variant. Any variant casts to string, but only strings cast to binary."""
    return value.try_cast("binary").isNotNull()


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()
