"""Required source table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def _build_struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_ID = LongType()
_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "us_cities": _build_struct_type(
        city_name=_TEXT,
        state_abbr=_TEXT,
        geo_location=_build_struct_type(lat=_NUMBER, lon=_NUMBER),
    ),
    "supplier_info": _build_struct_type(
        supplier_id=_ID, supplier_name=_TEXT, supplier_city=_TEXT, supplier_state=_TEXT
    ),
    "customer_data": _build_struct_type(
        customer_id=_ID, first_name=_TEXT, last_name=_TEXT, email=_TEXT
    ),
    "customer_address": _build_struct_type(
        address_id=_ID, customer_id=_ID, customer_city=_TEXT, customer_state=_TEXT
    ),
    "recipe_tags": _build_struct_type(tag_id=_ID, tag_property=_TEXT),
    "customer_survey": _build_struct_type(
        customer_id=_ID, tag_id=_ID, is_active=BooleanType()
    ),
    "recipe": _build_struct_type(
        recipe_id=_TEXT, recipe_name=_TEXT, tag_list=ArrayType(_TEXT)
    ),
    "website_activity": _build_struct_type(
        event_id=_ID,
        session_id=_TEXT,
        event_timestamp=_TIME,
        event_details=_TEXT,
        customer_id=_ID,
    ),
    "customer": _build_struct_type(c_custkey=_ID, c_mktsegment=_TEXT),
    "orders": _build_struct_type(
        o_orderkey=_ID, o_custkey=_ID, o_orderdate=_TIME, o_orderpriority=_TEXT
    ),
    "lineitem": _build_struct_type(
        l_orderkey=_ID, l_partkey=_ID, l_quantity=_NUMBER, l_extendedprice=_NUMBER
    ),
}


def is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` can be cast to ``expected`` without changing its meaning.

    Warehouse exports often store IDs and prices as decimals, and order timestamps as dates.
    """
    match expected:
        case LongType():
            is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
            return isinstance(actual, IntegralType) or is_integral_decimal
        case DoubleType():
            return isinstance(actual, NumericType)
        case TimestampNTZType():
            return isinstance(actual, (TimestampNTZType, TimestampType, DateType))
        case ArrayType():
            return isinstance(actual, ArrayType) and is_compatible_type(
                actual.elementType, expected.elementType
            )
        case StructType():
            return isinstance(actual, StructType) and not _find_schema_errors(
                actual, expected
            )
    return actual == expected


def _find_schema_errors(actual: StructType, expected: StructType) -> list[str]:
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not is_compatible_type(
            actual_type := actual_types[field.name], field.dataType
        ):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    return errors


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing every required column that is missing or incompatible.

    Column names are case-insensitive, as in Spark.
    """
    if errors := _find_schema_errors(actual, expected):
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
