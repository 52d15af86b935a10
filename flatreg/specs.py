"""Table specs: declared schemas, keys and column rules of the registry tables.

Readers always apply these schemas instead of inferring them, so a postcode
such as ``'00101'`` stays text and a NOT NULL rule is known even when the
storage format reports every column as nullable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and column rules of one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    # columns by which a store keeps the table in parts; owner_bucket is worked out from the owner's id
    part_by: tuple[str, ...] = ("owner_bucket",)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

RESIDENT_COLUMNS = (
    ("city", S),
    ("district", S),
    ("user_national_id", L),
    ("user_name", S),
    ("postcode", S),
    ("user_address", S),
)
VEHICLE_COLUMNS = (
    ("licence_plate", S),
    ("brand", S),
    ("model", S),
    ("production_year", D),
    ("owner_national_id", L),
)
DWELLING_COLUMNS = (
    ("city", S),
    ("district", S),
    ("street", S),
    ("building_number", I),
    ("apartment_number", I),
    ("owner_national_id", L),
)

# Keyed owner store: partition key (city, district), clustering key user_national_id.
RESIDENTS = TableSpec(
    "residents",
    _schema(*RESIDENT_COLUMNS),
    key=("city", "district", "user_national_id"),
    required=("city", "district", "user_national_id"),
    part_by=("city", "district"),
)

# Relational vehicle table: every column required, plate unique, text up to 255 chars.
VEHICLES = TableSpec(
    "vehicles",
    _schema(*VEHICLE_COLUMNS),
    key=("licence_plate",),
    required=("licence_plate", "brand", "model", "production_year", "owner_national_id"),
    max_length={"licence_plate": 255, "brand": 255, "model": 255},
)

# Relational dwelling table: five-column key, nullable owner.
DWELLINGS = TableSpec(
    "dwellings",
    _schema(*DWELLING_COLUMNS),
    key=("city", "district", "street", "building_number", "apartment_number"),
    required=("city", "district", "street", "building_number", "apartment_number"),
    part_by=("city", "district"),
)

RESIDENT_BATCHES = TableSpec(
    "resident_batches",
    _schema(("batch_id", L), ("ingested_at", TS), *RESIDENT_COLUMNS),
    key=("batch_id", "city", "district", "user_national_id"),
    required=("city", "district", "user_national_id"),
)

VEHICLE_INTAKE = TableSpec(
    "vehicle_intake",
    _schema(("intake_id", L), ("received_at", TS), *VEHICLE_COLUMNS),
    key=("intake_id",),
    required=VEHICLES.required,
    max_length=VEHICLES.max_length,
)

DWELLING_INTAKE = TableSpec(
    "dwelling_intake",
    _schema(("intake_id", L), ("received_at", TS), *DWELLING_COLUMNS),
    key=("intake_id",),
    required=DWELLINGS.required,
)

PLACES = TableSpec(
    "places",
    _schema(("city_name", S), ("districts", T.ArrayType(S))),
    key=("city_name",),
)

CAR_MODELS = TableSpec(
    "car_models",
    _schema(("brand", S), ("models", T.ArrayType(S))),
    key=("brand",),
)

MIGRATION_REQUESTS = TableSpec(
    "migration_requests",
    _schema(
        ("request_id", L),
        ("received_at", TS),
        ("city_names", S),
        ("district_names", S),
        ("write_mode", S),
        ("batch_entries", I),
        ("batch_bytes", S),
    ),
    key=("request_id",),
)

# The flat search document: owner id, five owner_ columns, the dwelling, the vehicle.
DOCUMENT_COLUMNS = (
    "owner_national_id",
    "owner_city",
    "owner_district",
    "owner_user_name",
    "owner_postcode",
    "owner_user_address",
    "city",
    "district",
    "street",
    "building_number",
    "apartment_number",
    "licence_plate",
    "brand",
    "model",
    "production_year",
)
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("owner_national_id", L)]
    + [T.StructField("owner_" + n, t) for n, t in RESIDENT_COLUMNS if n != "user_national_id"]
    + [T.StructField(n, t) for n, t in DWELLING_COLUMNS if n != "owner_national_id"]
    + [T.StructField(n, t) for n, t in VEHICLE_COLUMNS if n != "owner_national_id"]
)

DOCUMENTS = TableSpec(
    "owner_documents",
    DOCUMENT_SCHEMA,
    key=(
        "owner_city",
        "owner_district",
        "owner_national_id",
        "city",
        "district",
        "street",
        "building_number",
        "apartment_number",
        "licence_plate",
    ),
)

ALL_TABLES = {
    s.name: s
    for s in (
        RESIDENTS,
        VEHICLES,
        DWELLINGS,
        RESIDENT_BATCHES,
        VEHICLE_INTAKE,
        DWELLING_INTAKE,
        PLACES,
        CAR_MODELS,
        MIGRATION_REQUESTS,
    )
}
