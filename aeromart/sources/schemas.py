"""Schema definitions and validation for the input tables.

Timestamps are timezone-naive and represent UTC. A segment is one ticket on one flight: a row of
`ticket_flights`. Foreign keys are not enforced, so any of them may reference a missing row.
"""

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

STRING = StringType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FLIGHT_COLUMN_TYPES = {
    "flight_id": LONG,
    "flight_no": STRING,
    "scheduled_departure": TIMESTAMP_NTZ,
    "scheduled_arrival": TIMESTAMP_NTZ,
    "departure_airport": STRING,
    "arrival_airport": STRING,
    "status": STRING,
    "aircraft_code": STRING,
    "actual_departure": TIMESTAMP_NTZ,
    "actual_arrival": TIMESTAMP_NTZ,
}

SCHEMAS = {
    "aircrafts_data": _build_schema(aircraft_code=STRING, model=STRING, range_km=LONG),
    "airports_data": _build_schema(
        airport_code=STRING,
        airport_name=STRING,
        city=STRING,
        coordinates=STRING,
        timezone=STRING,
    ),
    "boarding_passes": _build_schema(
        ticket_no=STRING, flight_id=LONG, boarding_no=IntegerType(), seat_no=STRING
    ),
    "bookings": _build_schema(
        book_ref=STRING, book_date=TIMESTAMP_NTZ, total_amount=PRICE
    ),
    "flights": _build_schema(**_FLIGHT_COLUMN_TYPES),
    "seats": _build_schema(
        aircraft_code=STRING, seat_no=STRING, fare_conditions=STRING
    ),
    "ticket_flights": _build_schema(
        ticket_no=STRING, flight_id=LONG, fare_conditions=STRING, amount=PRICE
    ),
    "tickets": _build_schema(
        ticket_no=STRING,
        book_ref=STRING,
        passenger_id=STRING,
        passenger_name=STRING,
        contact_data=STRING,
    ),
    "flight_updates": _build_schema(
        update_id=LONG,
        changed_at=TIMESTAMP_NTZ,
        is_deleted=BooleanType(),
        **_FLIGHT_COLUMN_TYPES,
    ),
    "booking_export": _build_schema(line_id=LONG, raw_line=STRING),
}

FEED_TABLES = ("flight_updates", "booking_export")
DATABASE_TABLES = tuple(name for name in SCHEMAS if name not in FEED_TABLES)
FLIGHT_COLUMNS = tuple(_FLIGHT_COLUMN_TYPES)

# Maps renamed warehouse columns to their source names in the booking database.
DATABASE_COLUMN_NAMES = {"range_km": "range"}

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a table is missing, lacks a declared column or has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str, lenient: bool = False) -> DataFrame:
    """Select the declared columns of `table` in order and cast them to their declared types.

    Extra columns are dropped and lossless casts are allowed. Any other mismatches are reported
    together in a single SchemaError.

    `lenient` also allows casts between any numeric types, and coordinates stored as a numeric pair.
    A cast that would change a value then fails the query that reads it.
    """
    declared_schema = SCHEMAS[table]
    if df.schema == declared_schema:
        return df
    source_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in declared_schema:
        name = (
            field.name
            if field.name in source_types
            else DATABASE_COLUMN_NAMES.get(field.name)
        )
        if name not in source_types:
            errors.append(f"{field.name} is missing")
        elif _converts_without_loss(source_types[name], field.dataType):
            columns.append(_cast_column(name, source_types[name], field.dataType))
        elif lenient and _are_numeric_types(source_types[name], field.dataType):
            columns.append(
                _cast_column_checked(name, source_types[name], field.dataType)
            )
        elif lenient and name == "coordinates" and _is_numeric_pair(source_types[name]):
            columns.append(_format_point(name))
        else:
            actual = source_types[name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(columns).toDF(*declared_schema.names)


def file_matches_schema(parquet_file: str, table: str) -> bool:
    """Return whether a local Parquet file's footer has exactly the declared columns and types."""
    actual = pq.read_schema(parquet_file)
    expected = to_arrow_schema(SCHEMAS[table])
    return (actual.names, actual.types) == (expected.names, expected.types)


def declared_types_for(table: str, columns: list[str]) -> StructType:
    """Build a schema for the `columns` of an untyped text file. Undeclared columns are strings."""
    types = {field.name: field.dataType for field in SCHEMAS[table]}
    types |= {
        old: types[new] for new, old in DATABASE_COLUMN_NAMES.items() if new in types
    }
    return _build_schema(**{name: types.get(name, STRING) for name in columns})


def _converts_without_loss(source_type: DataType, target_type: DataType) -> bool:
    if source_type in _INTEGERS_BY_WIDTH and target_type in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source_type) <= _INTEGERS_BY_WIDTH.index(
            target_type
        )
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            source_type.scale <= target_type.scale
            and source_type.precision - source_type.scale
            <= target_type.precision - target_type.scale
        )
    return source_type == target_type or (source_type, target_type) == (
        TimestampType(),
        TIMESTAMP_NTZ,
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if source_type == TimestampType():
        # Convert via epoch microseconds so the session time zone cannot shift the value.
        return F.expr(
            f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
    return F.col(name).cast(target_type)


def _are_numeric_types(*types: DataType) -> bool:
    return all(isinstance(data_type, NumericType) for data_type in types)


def _cast_column_checked(
    name: str, source_type: DataType, target_type: DataType
) -> Column:
    converted = F.col(name).try_cast(target_type)
    is_lossless = converted.try_cast(source_type).eqNullSafe(F.col(name))
    error_message = F.format_string(
        f"{name} %s does not fit {target_type.simpleString()}", name
    )
    return F.when(is_lossless, converted).otherwise(F.raise_error(error_message))


def _is_numeric_pair(data_type: DataType) -> bool:
    is_pair = isinstance(data_type, StructType) and len(data_type) == 2
    return is_pair and _are_numeric_types(*[field.dataType for field in data_type])


def _format_point(name: str) -> Column:
    point = F.col(name).cast("struct<long: double, lat: double>")
    text = F.format_string("(%.20f,%.20f)", point["long"], point["lat"])
    return F.when(F.isnotnull(point["long"] + point["lat"]), text)
