"""Schemas for all input and stored tables, and their CSV header mappings."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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

from healthspark.errors import SchemaMismatch

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

SUBJECT_KEY = ("subject_id",)
DAY_KEY = ("subject_id", "date")
LAB_KEY = ("subject_id", "test_date", "test_name")
EXPORT_KEY = ("subject_id", "source", "file_name")
REPORT_KEY = ("subject_id", "path")
LINE_KEY = (*REPORT_KEY, "page_no", "line_no")

# Column name -> header in a meal export.
NUTRIENT_HEADERS = {
    "calories": "Calories",
    "fat_g": "Fat (g)",
    "saturated_fat": "Saturated Fat",
    "polyunsaturated_fat": "Polyunsaturated Fat",
    "monounsaturated_fat": "Monounsaturated Fat",
    "trans_fat": "Trans Fat",
    "cholesterol": "Cholesterol",
    "carbohydrates_g": "Carbohydrates (g)",
    "protein_g": "Protein (g)",
    "fiber": "Fiber",
    "sugar": "Sugar",
    "sodium_mg": "Sodium (mg)",
    "potassium": "Potassium",
    "vitamin_a": "Vitamin A",
    "vitamin_c": "Vitamin C",
    "calcium": "Calcium",
    "iron": "Iron",
}

# Column name -> header in a scale export.
MEASUREMENT_HEADERS = {
    "weight_lb": "Weight(lb)",
    "bmi": "BMI",
    "body_fat_pct": "Body Fat(%)",
    "fat_free_body_weight_lb": "Fat-free Body Weight(lb)",
    "subcutaneous_fat_pct": "Subcutaneous Fat(%)",
    "visceral_fat": "Visceral Fat",
    "body_water_pct": "Body Water(%)",
    "skeletal_muscle_pct": "Skeletal Muscle(%)",
    "muscle_mass_lb": "Muscle Mass(lb)",
    "bone_mass_lb": "Bone Mass(lb)",
    "protein_pct": "Protein(%)",
    "bmr_kcal": "BMR(kcal)",
    "metabolic_age": "Metabolic Age",
}

NUTRIENTS = tuple(NUTRIENT_HEADERS)
MACRONUTRIENTS = ("calories", "fat_g", "carbohydrates_g", "protein_g")
# Nutrient columns added after the first version of the nutrition schema.
ADDED_NUTRIENTS = (
    "trans_fat",
    "potassium",
    "vitamin_a",
    "vitamin_c",
    "calcium",
    "iron",
)
MEASUREMENTS = tuple(MEASUREMENT_HEADERS)
INTEGER_MEASUREMENTS = ("bmr_kcal", "metabolic_age")
WORKOUT_METRICS = ("calories_burned", "distance", "steps")


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and primary key columns (empty if there is no key)."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _define_table(name: str, key: tuple[str, ...], /, **columns: DataType) -> Table:
    return Table(
        name, StructType([StructField(*column) for column in columns.items()]), key
    )


def _define_daily_table(name: str, **value_columns: DataType) -> Table:
    return _define_table(
        name,
        DAY_KEY,
        subject_id=BIGINT,
        date=DATE,
        **value_columns,
        created_at=TIMESTAMP_NTZ,
    )


def _define_entry_table(name: str, **value_columns: DataType) -> Table:
    metadata_columns = {
        "entry_id": BIGINT,
        "subject_id": BIGINT,
        "received_at": TIMESTAMP_NTZ,
    }
    return _define_table(
        name, (), **metadata_columns, time_text=STRING, **value_columns, note=STRING
    )


def _numbers(columns: Iterable[str], whole: Iterable[str] = ()) -> dict[str, DataType]:
    return dict.fromkeys(columns, DOUBLE) | dict.fromkeys(whole, INT)


NUTRITION_DAILY = _define_daily_table(
    "nutrition_daily", **_numbers(NUTRIENTS, whole=["calories"]), meal_count=INT
)
NUTRITION_DAILY_OLD = _define_daily_table(
    "nutrition_daily_old",
    **_numbers(
        (name for name in NUTRIENTS if name not in ADDED_NUTRIENTS), whole=["calories"]
    ),
    meal_count=INT,
)
ACTIVITY_DAILY = _define_daily_table(
    "activity_daily",
    calories_burned=INT,
    distance=DOUBLE,
    steps=INT,
    activity_count=INT,
)
BODY_COMPOSITION = _define_daily_table(
    "body_composition", **_numbers(MEASUREMENTS, INTEGER_MEASUREMENTS)
)
LAB_RESULTS = _define_table(
    "lab_results",
    LAB_KEY,
    id=BIGINT,
    subject_id=BIGINT,
    test_date=DATE,
    panel_name=STRING,
    test_name=STRING,
    result_value=DOUBLE,
    result_text=STRING,
    result_flag=STRING,
    result_unit=STRING,
    reference_range_text=STRING,
    reference_range_low=DOUBLE,
    reference_range_high=DOUBLE,
    is_abnormal=BooleanType(),
    notes=STRING,
    lab_name=STRING,
    created_at=TIMESTAMP_NTZ,
)
DAILY_TABLES = (NUTRITION_DAILY, ACTIVITY_DAILY, BODY_COMPOSITION)
STORED_TABLES = (*DAILY_TABLES, LAB_RESULTS)

# User-facing lab columns; excludes internal IDs and audit metadata.
LAB_DISPLAY_COLUMNS = tuple(
    name
    for name in LAB_RESULTS.columns
    if name not in ("id", "subject_id", "created_at")
)

MEAL_ENTRIES = _define_entry_table("meal_entries", meal=STRING, **_numbers(NUTRIENTS))
WORKOUT_ENTRIES = _define_entry_table(
    "workout_entries",
    activity_type=STRING,
    **dict.fromkeys(WORKOUT_METRICS, STRING),
    duration=STRING,
)
WEIGH_IN_ENTRIES = _define_entry_table("weigh_in_entries", **_numbers(MEASUREMENTS))
EXPORT_FILES = _define_table(
    "export_files",
    EXPORT_KEY,
    file_id=BIGINT,
    subject_id=BIGINT,
    source=STRING,
    file_name=STRING,
    modified_at=TIMESTAMP_NTZ,
    content=STRING,
)
REPORT_FILES = _define_table(
    "report_files",
    REPORT_KEY,
    subject_id=BIGINT,
    path=STRING,
    modified_at=TIMESTAMP_NTZ,
    content=BinaryType(),
)
REPORT_PAGES = _define_table(
    "report_pages",
    (*REPORT_KEY, "page_no"),
    subject_id=BIGINT,
    path=STRING,
    modified_at=TIMESTAMP_NTZ,
    page_no=INT,
    text=STRING,
)
VIEW_REQUESTS = _define_table(
    "view_requests",
    ("request_id",),
    request_id=BIGINT,
    subject_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    preset=STRING,
    start_date=DATE,
    end_date=DATE,
    panels=ArrayType(STRING),
    tests=ArrayType(STRING),
)

TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        NUTRITION_DAILY_OLD,
        MEAL_ENTRIES,
        WORKOUT_ENTRIES,
        WEIGH_IN_ENTRIES,
        EXPORT_FILES,
        REPORT_FILES,
        REPORT_PAGES,
        VIEW_REQUESTS,
    )
}


@dataclass(frozen=True)
class Feed:
    """Configuration for one event type, ingested from CSV exports or as individual entries.

    ``headers`` maps each column to its required CSV header, ``note_header`` is the header of
    the optional free-text column, and ``amounts`` lists the numeric columns. ``label`` names
    the column that categorizes each entry, if there is one.
    """

    source: str
    entries: Table
    target: Table
    headers: Mapping[str, str]
    note_header: str
    amounts: tuple[str, ...]
    label: str | None = None


MEALS = Feed(
    source="meals",
    entries=MEAL_ENTRIES,
    target=NUTRITION_DAILY,
    headers={"time_text": "Date", "meal": "Meal", **NUTRIENT_HEADERS},
    note_header="Note",
    amounts=NUTRIENTS,
    label="meal",
)
WORKOUTS = Feed(
    source="workouts",
    entries=WORKOUT_ENTRIES,
    target=ACTIVITY_DAILY,
    headers={
        "time_text": "Date",
        "activity_type": "Activity Type",
        "calories_burned": "Calories",
        "distance": "Distance",
        "steps": "Steps",
        "duration": "Time",
    },
    note_header="Title",
    amounts=WORKOUT_METRICS,
    label="activity_type",
)
WEIGH_INS = Feed(
    source="weigh_ins",
    entries=WEIGH_IN_ENTRIES,
    target=BODY_COMPOSITION,
    headers={"time_text": "Time of Measurement", **MEASUREMENT_HEADERS},
    note_header="Remarks",
    amounts=MEASUREMENTS,
)
FEEDS = (MEALS, WORKOUTS, WEIGH_INS)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``SchemaMismatch`` listing missing columns (case-sensitive)."""
    actual_columns = df.columns
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise SchemaMismatch(f"columns {missing} are not among {actual_columns}")
    return df
