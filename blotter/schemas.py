"""Schema definitions for the input and warehouse tables.

Every field is nullable because Parquet enforces no constraints; `blotter.quality` checks keys.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema with the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


REPORT = columns(
    dr_no=BIGINT,
    date_occ=TEXT,
    time_occ=INT,
    area=INT,
    area_name=TEXT,
    rpt_dist_no=INT,
    crm_cd=INT,
    crm_cd_desc=TEXT,
    premis_cd=INT,
    premis_desc=TEXT,
    weapon_used_cd=INT,
    weapon_desc=TEXT,
    status=TEXT,
    status_desc=TEXT,
    vict_age=INT,
    vict_sex=TEXT,
    vict_descent=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    crm_cd_1=INT,
    crm_cd_2=INT,
    crm_cd_3=INT,
    crm_cd_4=INT,
)
RAW = concat_schemas(columns(load_seq=BIGINT), REPORT)
FEED = concat_schemas(columns(load_seq=BIGINT, entered_at=LOCAL_TIME), REPORT)
EXTRACT_LINES = columns(line_id=BIGINT, file_name=TEXT, line_no=INT, line=TEXT)

DIM_DATE = columns(
    date_key=BIGINT, date_occ=DATE, year=INT, month=INT, day=INT, day_of_week=INT
)
DIM_AREA = columns(area_key=BIGINT, area=INT, area_name=TEXT, rpt_dist_no=INT)
DIM_CRIME = columns(crime_key=BIGINT, crm_cd=INT, crm_cd_desc=TEXT)
DIM_PREMIS = columns(premis_key=BIGINT, premis_cd=INT, premis_desc=TEXT)
DIM_WEAPON = columns(weapon_key=BIGINT, weapon_used_cd=INT, weapon_desc=TEXT)
DIM_STATUS = columns(status_key=BIGINT, status=TEXT, status_desc=TEXT)
DIM_AGE_GROUP = columns(
    age_group_key=BIGINT, age_group_label=TEXT, age_min=INT, age_max=INT
)

FOREIGN_KEYS = (
    "date_key",
    "area_key",
    "crime_key",
    "premis_key",
    "weapon_key",
    "status_key",
    "age_group_key",
)
# Report columns passed through to the fact table unchanged.
CARRIED_COLUMNS = (
    "time_occ",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "lat",
    "lon",
    "crm_cd_1",
    "crm_cd_2",
    "crm_cd_3",
    "crm_cd_4",
)
FACT = concat_schemas(
    columns(dr_no=BIGINT, **dict.fromkeys(FOREIGN_KEYS, BIGINT)),
    StructType([REPORT[name] for name in CARRIED_COLUMNS]),
)

ROSTER = columns(entry_id=BIGINT, area=INT, period=INT, units=INT)
