"""Column names and table schemas for the purchase log and the weekly panel."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

HOUSEHOLD = "household_key"
LINE = "line_id"
OFFSET = "feed_offset"
IS_DELETED = "deleted"
WEEK = "week_of"
LABEL = "egg_week0"
LAGS = ("egg_week1", "egg_week2", "egg_week3")
FLAGS = (LABEL, *LAGS)
ACTIVITY = "line_count"
TRIPS = "basket_count"
BASKET_AVERAGES = ("avg_basket_discount", "avg_basket_spend")
NUMERIC_PREDICTORS = (*LAGS, ACTIVITY, *BASKET_AVERAGES)
DEMOGRAPHICS = (
    "marital_status_code",
    "age_desc",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
)

# Columns of a raw point-of-sale CSV export, in file order.
EXPORT_TYPES: dict[str, DataType] = {
    HOUSEHOLD: LongType(),
    "basket_id": LongType(),
    "day_no": IntegerType(),
    "product_id": LongType(),
    "department": StringType(),
    "commodity_desc": StringType(),
    "net_spend_amt": DoubleType(),
    "loy_card_disc": DoubleType(),
    **dict.fromkeys(DEMOGRAPHICS, StringType()),
}
LINE_TYPES: dict[str, DataType] = {LINE: LongType(), **EXPORT_TYPES}
FEED_TYPES: dict[str, DataType] = {
    OFFSET: LongType(),
    "received_day": IntegerType(),
    **LINE_TYPES,
}
CHANGE_TYPES: dict[str, DataType] = {**FEED_TYPES, IS_DELETED: BooleanType()}
PANEL_TYPES: dict[str, DataType] = {
    "row_id": LongType(),
    HOUSEHOLD: LongType(),
    ACTIVITY: LongType(),
    WEEK: IntegerType(),
    **dict.fromkeys(FLAGS, IntegerType()),
    **dict.fromkeys(DEMOGRAPHICS, StringType()),
    **dict.fromkeys(BASKET_AVERAGES, DoubleType()),
}
COLUMN_TYPES = {**CHANGE_TYPES, **PANEL_TYPES, TRIPS: LongType()}

WEEK_LABEL_PREFIX = "Week of "

# Strings that represent null in CSV exports.
MISSING_TOKENS = ("", "NA", "NaN")
# CSV options for quotes escaped by doubling. Without charToEscapeQuoteEscaping, NUL also escapes.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns with the given names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def schema_for_columns(*columns: str) -> StructType:
    """Build a schema for the given columns, looking up their types in ``COLUMN_TYPES``."""
    return build_schema({name: COLUMN_TYPES[name] for name in columns})


LINE_SCHEMA = build_schema(LINE_TYPES)
FEED_SCHEMA = build_schema(FEED_TYPES)
CHANGE_SCHEMA = build_schema(CHANGE_TYPES)
PANEL_SCHEMA = build_schema(PANEL_TYPES)
