"""Schema definitions and validation for the thirteen source tables."""

from functools import cache

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SCHEMAS = {
    "field_history": """
        id bigint, opportunity_id bigint, field string, createddate timestamp_ntz,
        old_value string, new_value string, loaded_at timestamp_ntz""",
    "opportunity": """
        opportunity_id bigint, opportunity_name string, account_id bigint, opportunity_owner bigint,
        created_date date, stage string, close_date date, amount decimal(18,2),
        forecast_acv decimal(18,2), forecast_total_acv_backup decimal(18,2),
        existing_acv decimal(18,2), opportunity_currency string, opportunity_record_type string,
        deal_type string, revenue_type string""",
    "crm_user": "id bigint, name string, role string, active boolean",
    "crm_account": "id bigint, name string, function_type string",
    "org_units": "unit_id bigint, kind string, name string, parent_id bigint",
    "org_unit_changes": """
        change_id bigint, unit_id bigint, change_type string, old_parent_id bigint, loaded_at timestamp_ntz""",
    "crm_mapping": "site_id bigint, crm_account_id bigint",
    "pallets": "pallet_id bigint, site_id bigint, created_at timestamp_ntz, loaded_at timestamp_ntz",
    "pallet_lines": """
        line_id bigint, kind string, pallet_id bigint, site_id bigint, created_at timestamp_ntz,
        loaded_at timestamp_ntz""",
    "shipments": """
        shipment_id bigint, site_id bigint, created_at timestamp_ntz, shipped boolean, notes string,
        loaded_at timestamp_ntz""",
    "receipts": """
        receipt_id bigint, site_id bigint, created_at timestamp_ntz, status string,
        loaded_at timestamp_ntz""",
    "work_orders": "work_order_id bigint, site_id bigint, created_at timestamp_ntz, loaded_at timestamp_ntz",
    "stock_transfers": """
        transfer_id bigint, direction string, site_id bigint, created_at timestamp_ntz,
        transfer_status string, status int, loaded_at timestamp_ntz""",
}

# Exports differ in integer width, decimal precision and timestamp type.
_TYPE_FAMILIES = (IntegralType, DecimalType, (TimestampType, TimestampNTZType))


class SchemaError(ValueError):
    """Raised when an expected column is missing or has an incompatible type."""


@cache
def parse_schema(columns: str) -> StructType:
    """Parse a DDL string such as "id bigint, name string" into a `StructType`."""
    return StructType.fromDDL(columns)


def check_schema(
    table: str, actual_schema: StructType, expected_ddl: str | None = None
) -> None:
    """Raise `SchemaError` unless `actual_schema` has every expected column with a compatible type.

    `expected_ddl` defaults to `SCHEMAS[table]`.
    Parquet reads a missing column as null, which would silently empty a report.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in parse_schema(expected_ddl or SCHEMAS[table]):
        if field.name not in actual_types:
            errors.append(f"missing column {field.name}")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )
