"""Code normalization, unknown dimension members and weapon flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column

# Natural keys and label of the dimension members that represent missing values.
UNKNOWN_CODE = -1
UNKNOWN_STATUS = "UNK"
UNKNOWN_LABEL = "UNKNOWN / NOT PROVIDED"

OFFENCE_COLUMNS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")


def normalize_code(code: ColumnLike) -> Column:
    """Uppercase a code and trim spaces. Tabs are preserved, and blanks do not become null."""
    return F.trim(F.upper(code))


def distinct_offence_codes() -> Column:
    """Return a report's distinct non-null offence codes in their original order."""
    return F.array_distinct(F.array_compact(F.array(*OFFENCE_COLUMNS)))


def weapon_flag_by_description(description: ColumnLike) -> Column:
    """Return 0 if the weapon description is null, empty or starts with UNKNOWN; otherwise 1."""
    is_unknown_or_empty = as_column(description).rlike(r"(?i)^(?:UNKNOWN|\z)")
    return F.when(~is_unknown_or_empty, 1).otherwise(0)


def weapon_flag_by_code(code: ColumnLike) -> Column:
    """Return 1 if any weapon was recorded, even one of unknown type; otherwise 0."""
    return F.when(as_column(code) != UNKNOWN_CODE, 1).otherwise(0)
